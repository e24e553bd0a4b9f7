"""Detect outages and rain events in a stream of readings whose micro-batches arrive in event-time order.

Both are reported while still in progress. Spark's session windows only emit closed sessions, so each job
maintains its own state table with one row per station and updates it on every micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fieldstream.functions.times import HOUR
from fieldstream.operators.episodes import gap_exceeds, rain_events, detect_reading_gaps
from fieldstream.operators.keys import last_per_key
from fieldstream.scratch import cached
from fieldstream.sources.warehouse import Transaction, Warehouse
from fieldstream.streaming.runner import start_stream
from fieldstream.tables import LAST_RAIN_EVENTS, LAST_SEEN, OUTAGES, RAIN_EVENTS


def start_outage_alerts(
    readings: DataFrame,
    warehouse: Warehouse,
    interval_seconds: int | None = None,
    gap_seconds: int = HOUR,
) -> StreamingQuery:
    """Record an outage when a station has no readings for over `gap_seconds`, and set `back_at` when it recovers.

    Gaps are measured against the latest event time across all stations rather than processing time, so replaying
    historical data produces the same alerts.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        previous_state_df = transaction.read(LAST_SEEN)
        with cached(
            detect_reading_gaps(batch_df, previous_state_df, gap_seconds)
        ) as gaps_df:
            is_ongoing = col("back_at").isNull()
            last_seen_df = gaps_df.filter(is_ongoing).selectExpr(
                "station_id", "silent_since AS last_seen"
            )
            current_state_df = transaction.replace(LAST_SEEN, last_seen_df)
            was_overdue, is_overdue = (
                gap_exceeds(
                    "silent_since",
                    state_df.agg(F.max("last_seen")).scalar(),
                    gap_seconds,
                ).eqNullSafe(True)
                for state_df in (previous_state_df, current_state_df)
            )
            transaction.merge(
                OUTAGES, gaps_df.filter(~is_ongoing | (is_overdue & ~was_overdue))
            )

    return start_stream(
        readings.select("station_id", "date_time"),
        warehouse,
        "outages",
        process_batch,
        interval_seconds,
    )


def start_rain_events(
    readings: DataFrame,
    warehouse: Warehouse,
    interval_seconds: int | None = None,
    gap_seconds: int = HOUR,
) -> StreamingQuery:
    """Incrementally maintain the rain events table, updating each event's row while the rain continues."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with cached(
            rain_events(batch_df, transaction.read(LAST_RAIN_EVENTS), gap_seconds)
        ) as events_df:
            transaction.merge(RAIN_EVENTS, events_df.filter("changed").drop("changed"))
            transaction.replace(
                LAST_RAIN_EVENTS,
                last_per_key(
                    events_df.drop("changed"), ["station_id"], ["event_start"]
                ),
            )

    rain_readings_df = readings.select(
        "station_id", "date_time", "precipitation"
    ).filter("precipitation > 0")
    return start_stream(
        rain_readings_df, warehouse, "rain_events", process_batch, interval_seconds
    )

"""Hourly, daily and weekly aggregates, updated incrementally from a stream of readings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, window
from pyspark.sql.streaming import StreamingQuery

from fieldstream.functions.numbers import finite_or_null
from fieldstream.operators import rollups
from fieldstream.scratch import cached
from fieldstream.sources.warehouse import Transaction, Warehouse, get_partition_values
from fieldstream.streaming.runner import start_stream
from fieldstream.tables import (
    CLOSED_HOURS,
    LIVE_DAILY_SUMMARY,
    LIVE_WEEKLY_RAIN,
    STATIONS,
    Table,
)


def start_hourly_temperature(
    readings: DataFrame,
    warehouse: Warehouse,
    interval_seconds: int | None = None,
    lateness: str = "2 hours",
) -> StreamingQuery:
    """Append each station's hourly mean temperature once the watermark, delayed by `lateness`, closes the window."""
    hourly_df = (
        readings.select("station_id", "date_time", "temperature")
        .withWatermark("date_time", lateness)
        .groupBy("station_id", window("date_time", "1 hour"))
        .agg(
            count("*").alias("readings"),
            avg(finite_or_null("temperature")).alias("avg_temp"),
        )
        .select(
            "station_id",
            col("window.start").alias("hour_start"),
            "readings",
            "avg_temp",
        )
    )

    def append_batch(transaction: Transaction, closed_windows_df: DataFrame) -> None:
        transaction.append(CLOSED_HOURS, closed_windows_df)

    return start_stream(
        hourly_df, warehouse, "hourly_temperature", append_batch, interval_seconds
    )


def _upsert_period_summaries(
    transaction: Transaction,
    table: Table,
    summaries_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's summaries into the existing summaries for the same periods.

    These tables accept arbitrarily late data, so operator state could never be evicted and would grow without bound.
    The table holds the state instead, and only the partitions affected by the batch are read and overwritten.
    """
    with cached(summaries_df) as updates_df:
        if partitions := get_partition_values(table, updates_df):
            existing_df = transaction.read(table, partitions).select(updates_df.columns)
            transaction.replace(
                table, merge_fn(existing_df.union(updates_df)), partitions
            )


def start_daily_summary(
    readings: DataFrame, warehouse: Warehouse, interval_seconds: int | None = None
) -> StreamingQuery:
    """Maintain daily temperature, wind and precipitation aggregates per station. Late readings update their day."""

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        _upsert_period_summaries(
            transaction,
            LIVE_DAILY_SUMMARY,
            rollups.summarise_days(batch_df),
            rollups.merge_days,
        )

    projected_df = readings.select(
        "station_id", "date_time", "temperature", "wind_speed", "precipitation"
    )
    return start_stream(
        projected_df, warehouse, "daily_summary", upsert_batch, interval_seconds
    )


def start_weekly_precipitation(
    readings: DataFrame, warehouse: Warehouse, interval_seconds: int | None = None
) -> StreamingQuery:
    """Maintain each station's weekly precipitation, with its altitude stratum. Late readings update their week."""

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        def merge_and_add_stratum(weekly_df: DataFrame) -> DataFrame:
            strata_df = transaction.read(STATIONS).select("station_id", "stratum")
            return rollups.merge_weekly_summaries(weekly_df).join(
                strata_df, "station_id", "left"
            )

        _upsert_period_summaries(
            transaction,
            LIVE_WEEKLY_RAIN,
            rollups.summarise_weeks(batch_df),
            merge_and_add_stratum,
        )

    projected_df = readings.select("station_id", "date_time", "precipitation")
    return start_stream(
        projected_df, warehouse, "weekly_precipitation", upsert_batch, interval_seconds
    )

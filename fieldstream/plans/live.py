"""Plans that run the streaming jobs until all polls, readings or photos in the data folder are processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldstream.operators.polls import polls_to_messages, classify_polls
from fieldstream.operators.rollups import with_mean_temperature
from fieldstream.parsing import spread
from fieldstream.plans.inputs import read_table
from fieldstream.sources.data_folder import stream_table
from fieldstream.sources.warehouse import Warehouse
from fieldstream.streaming import alerts, ingest, leaf_uploads, summaries
from fieldstream.tables import (
    CLOSED_HOURS,
    DAILY_FINDINGS,
    DEAD_LETTERS,
    LIVE_DAILY_SUMMARY,
    LIVE_WEEKLY_RAIN,
    OUTAGES,
    PHOTOS,
    POLLS,
    RAIN_EVENTS,
    READINGS,
    STATION_STATUS,
)


def _run_stream_to_completion(
    start: Callable[..., StreamingQuery], stream_df: DataFrame, data_dir: str
) -> Warehouse:
    warehouse = Warehouse.copy_of(stream_df.sparkSession, data_dir)
    start(stream_df, warehouse, interval_seconds=None).awaitTermination()
    return warehouse


def publish_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polls that contain a new reading and return the queued messages."""
    warehouse = _run_stream_to_completion(
        ingest.start_publisher, stream_table(spark, data_dir, POLLS), data_dir
    )
    return ingest.get_station_queue(warehouse).read()


def consume_station_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each successful poll to the consumer as a message and return the ingested readings."""
    messages = polls_to_messages(stream_table(spark, data_dir, POLLS))
    return ingest.read_ingested_readings(
        _run_stream_to_completion(ingest.start_consumer, messages, data_dir)
    )


def live_station_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the polls through the new-reading filter, queue and consumer, and return the ingested readings."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    ingest.run_live_ingest(
        stream_table(spark, data_dir, POLLS), warehouse, interval_seconds=None
    )
    return ingest.read_ingested_readings(warehouse)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter messages that the consumer cannot process, with the rejection reason."""
    messages = polls_to_messages(stream_table(spark, data_dir, POLLS))
    return (
        _run_stream_to_completion(ingest.start_dead_letter_audit, messages, data_dir)
        .read(DEAD_LETTERS)
        .drop("day")
    )


def stream_station_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading time and the time it last responded."""
    return _run_stream_to_completion(
        ingest.start_heartbeat, stream_table(spark, data_dir, POLLS), data_dir
    ).read(STATION_STATUS)


def replay_poll_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the poll history through the new-reading filter in batch mode and return each poll's classification."""
    return classify_polls(spread(read_table(spark, data_dir, POLLS), *POLLS.key))


def stream_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature for each closed hourly window."""
    readings = stream_table(spark, data_dir, READINGS)
    return _run_stream_to_completion(
        summaries.start_hourly_temperature, readings, data_dir
    ).read(CLOSED_HOURS)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running weather summary per station and day."""
    daily_summary = _run_stream_to_completion(
        summaries.start_daily_summary, stream_table(spark, data_dir, READINGS), data_dir
    ).read(LIVE_DAILY_SUMMARY)
    return with_mean_temperature(daily_summary).select(
        "station_id",
        "day",
        "readings",
        "avg_temp",
        "min_temp",
        "max_temp",
        "max_wind_speed",
        "total_precip",
    )


def stream_weekly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running rainfall total per station and week."""
    readings = stream_table(spark, data_dir, READINGS)
    return _run_stream_to_completion(
        summaries.start_weekly_precipitation, readings, data_dir
    ).read(LIVE_WEEKLY_RAIN)


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station outages (over an hour without readings), including ongoing ones."""
    readings = stream_table(spark, data_dir, READINGS)
    return (
        _run_stream_to_completion(alerts.start_outage_alerts, readings, data_dir)
        .read(OUTAGES)
        .drop("day")
    )


def stream_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rain events, including ongoing ones."""
    readings = stream_table(spark, data_dir, READINGS)
    return (
        _run_stream_to_completion(alerts.start_rain_events, readings, data_dir)
        .read(RAIN_EVENTS)
        .drop("day")
    )


def monitor_leaf_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the uploaded leaf photos and count the findings per day."""
    return _run_stream_to_completion(
        leaf_uploads.start_leaf_monitor, stream_table(spark, data_dir, PHOTOS), data_dir
    ).read(DAILY_FINDINGS)

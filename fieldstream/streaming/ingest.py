"""Live ingestion: a publisher queues polls that contain new readings, and a consumer writes them to the warehouse."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldstream.jobs.daily_summary import refresh_daily_summary
from fieldstream.operators.keys import first_per_key
from fieldstream.operators.polls import (
    ARRIVAL_ORDER,
    validate_messages,
    build_message_body,
    filter_new_readings,
    filter_valid_polls,
)
from fieldstream.parsing import spread
from fieldstream.scratch import cached
from fieldstream.session import run_concurrently
from fieldstream.sources.warehouse import Transaction, Warehouse
from fieldstream.streaming.queue import MessageQueue
from fieldstream.streaming.runner import start_stream
from fieldstream.tables import (
    DEAD_LETTERS,
    PUBLISH_WATERMARKS,
    READINGS,
    STATION_STATUS,
    STATIONS,
)

POLLING_INTERVAL_SECONDS = 300


def get_station_queue(warehouse: Warehouse) -> MessageQueue:
    """Return the message queue that connects the warehouse's publisher and consumer."""
    return MessageQueue(warehouse.spark, f"{warehouse.root}/queue")


def start_publisher(
    polls: DataFrame,
    warehouse: Warehouse,
    interval_seconds: int | None = POLLING_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Publish polled readings that are newer than their station's high-water mark and permanently drop the rest.

    High-water marks are stored in a table with one row per station rather than in keyed operator state, which would
    route all of a station's polls through one Python task. They advance only after the batch is published, so a
    failure between the two steps loses no data.
    """
    stream_name = "publisher"
    queue = get_station_queue(warehouse)

    def publish_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        watermarks_df = transaction.read(PUBLISH_WATERMARKS)
        with cached(
            filter_new_readings(spread(batch_df, "poll_id"), watermarks_df)
        ) as new_readings_df:
            queue.publish(
                new_readings_df.withColumn("message", build_message_body()).drop(
                    "body"
                ),
                transaction.last_batch(stream_name),
            )
            timestamps_df = watermarks_df.union(
                new_readings_df.select("station_id", "reading_time")
            )
            transaction.replace(
                PUBLISH_WATERMARKS,
                timestamps_df.groupBy("station_id").agg(
                    F.max("last_updated").alias("last_updated")
                ),
            )

    return start_stream(polls, warehouse, stream_name, publish_batch, interval_seconds)


def _keep_dead_letters(transaction: Transaction, checked: DataFrame) -> None:
    transaction.insert_new(
        DEAD_LETTERS,
        checked.filter("reason IS NOT NULL").select(DEAD_LETTERS.columns).distinct(),
    )


def start_consumer(
    messages: DataFrame, warehouse: Warehouse, interval_seconds: int | None = None
) -> StreamingQuery:
    """Insert new readings, deduplicated by station and timestamp, and write invalid messages to the dead-letter table.

    Each reading is written with its source `poll_id` for lineage.
    """

    def consume_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with cached(
            validate_messages(spread(batch_df, "poll_id"), transaction.read(STATIONS))
        ) as validated_df:
            accepted_df = validated_df.filter("reason IS NULL").select(
                *READINGS.columns, *ARRIVAL_ORDER
            )
            deduplicated_df = first_per_key(
                accepted_df, READINGS.key, ARRIVAL_ORDER
            ).drop("polled_at")
            # Materialize the cache first. Otherwise both concurrent jobs would parse the batch, on different executors.
            inserted_df = transaction.insert_new(READINGS, deduplicated_df)
            run_concurrently(
                transaction.spark,
                lambda: refresh_daily_summary(transaction, inserted_df),
                lambda: _keep_dead_letters(transaction, validated_df),
            )

    return start_stream(
        messages, warehouse, "consumer", consume_batch, interval_seconds
    )


def start_dead_letter_audit(
    messages: DataFrame, warehouse: Warehouse, interval_seconds: int | None = None
) -> StreamingQuery:
    """Write invalid messages and their rejection reasons to the dead-letter table without storing any readings."""

    def audit_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        _keep_dead_letters(
            transaction,
            validate_messages(spread(batch_df, "poll_id"), transaction.read(STATIONS)),
        )

    return start_stream(
        messages, warehouse, "dead_letter_audit", audit_batch, interval_seconds
    )


def start_heartbeat(
    polls: DataFrame, warehouse: Warehouse, interval_seconds: int | None = None
) -> StreamingQuery:
    """Maintain one status row per station with the timestamps of its latest reading and latest valid poll."""
    status_df = (
        filter_valid_polls(polls)
        .groupBy("station_id")
        .agg(
            F.max("reading_time").alias("last_updated"),
            F.max("polled_at").alias("last_checked"),
        )
    )

    def upsert_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        transaction.upsert(STATION_STATUS, updates_df)

    return start_stream(
        status_df,
        warehouse,
        "heartbeat",
        upsert_batch,
        interval_seconds,
        output_mode="update",
    )


def run_live_ingest(
    polls: DataFrame,
    warehouse: Warehouse,
    interval_seconds: int | None = POLLING_INTERVAL_SECONDS,
) -> None:
    """Run the publisher and consumer until either stops. With no interval, process the available polls and return."""
    messages = get_station_queue(warehouse).stream()
    with ExitStack() as stack:
        publisher = start_publisher(polls, warehouse, interval_seconds)
        stack.callback(publisher.stop)
        if interval_seconds is None:
            publisher.awaitTermination()
        consumer = start_consumer(messages, warehouse, interval_seconds)
        stack.callback(consumer.stop)
        active_queries = (
            [consumer] if interval_seconds is None else [publisher, consumer]
        )
        while not any(query.awaitTermination(1) for query in active_queries):
            continue


def read_ingested_readings(warehouse: Warehouse) -> DataFrame:
    """Return the readings inserted by the consumer, each with its source `poll_id`."""
    appended_df = warehouse.snapshot().appended(READINGS, lineage="poll_id bigint")
    return appended_df.filter("poll_id IS NOT NULL").select(
        *READINGS.columns, "poll_id"
    )

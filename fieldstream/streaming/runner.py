"""Write a stream to a warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldstream.session import (
    SHUFFLE_PARTITIONS,
    default_setting,
    get_shuffle_partition_count,
)
from fieldstream.sources.warehouse import Transaction, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    interval_seconds: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` on every micro-batch, inside a transaction that also records the batch ID.

    Spark replays the last batch after a crash, so batches that are already committed are skipped. The checkpoint
    is stored in the warehouse under `stream_name`, which keeps it in sync with the recorded batch IDs.

    A batch is triggered every `interval_seconds`. With None, the stream processes all available data and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_warehouse = Warehouse(batch_df.sparkSession, warehouse.root)
        if batch_warehouse.snapshot().last_batch(stream_name) >= batch_id:
            # Stateful operators still need to process the replayed batch.
            batch_df.write.format("noop").mode("append").save()
            return
        with batch_warehouse.transaction() as transaction:
            transaction.record_batch(stream_name, batch_id)
            process_batch(transaction, batch_df)

    trigger = (
        {"availableNow": True}
        if interval_seconds is None
        else {"processingTime": f"{interval_seconds} seconds"}
    )
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{stream_name}")
        .trigger(**trigger)
    )
    with default_setting(
        stream_df.sparkSession,
        SHUFFLE_PARTITIONS,
        str(get_shuffle_partition_count(stream_df.sparkSession)),
    ):
        return writer.start()

"""Streaming classification of uploaded leaf photos, with daily counts for detecting disease outbreaks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from fieldstream.models.leaf_models import LEAF_CLASSES, Model, typical_colour_model
from fieldstream.models.leaves import score_photos
from fieldstream.parsing import spread
from fieldstream.scratch import cached
from fieldstream.sources.photos import Decoder, decode_photo
from fieldstream.sources.warehouse import Transaction, Warehouse, get_partition_values
from fieldstream.streaming.runner import start_stream
from fieldstream.tables import DAILY_FINDINGS, LEAF_FINDINGS


def start_leaf_monitor(
    uploads: DataFrame,
    warehouse: Warehouse,
    interval_seconds: int | None = None,
    model: Model = typical_colour_model,
    classes: Sequence[str] = LEAF_CLASSES,
    decoder: Decoder = decode_photo,
) -> StreamingQuery:
    """Store one prediction or error per upload and recompute the aggregates for each affected UTC day.

    There is one aggregate row per day and finding (including `unreadable`), with the number of `photos`, the number
    `confirmed` by an agronomist's diagnosis, and their `mean_confidence`. Late or redelivered uploads are counted
    once, on their upload day.
    """

    def score_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        scored_df = score_photos(spread(batch_df, "photo_id"), model, classes, decoder)
        with cached(scored_df.dropDuplicates(["photo_id"])) as findings_df:
            transaction.insert_new(LEAF_FINDINGS, findings_df)
            days = get_partition_values(LEAF_FINDINGS, findings_df)
        transaction.replace(
            DAILY_FINDINGS,
            _aggregate_daily_findings(transaction.read(LEAF_FINDINGS, days)),
            days,
        )

    return start_stream(
        uploads, warehouse, "leaf_monitor", score_batch, interval_seconds
    )


def _aggregate_daily_findings(findings_df: DataFrame) -> DataFrame:
    finding = when(col("readable"), col("prediction")).otherwise("unreadable")
    return findings_df.groupBy(
        col("day").alias("upload_day"), finding.alias("finding")
    ).agg(
        count("*").alias("photos"),
        count_if(col("diagnosis") == col("prediction")).alias("confirmed"),
        avg("confidence").alias("mean_confidence"),
    )

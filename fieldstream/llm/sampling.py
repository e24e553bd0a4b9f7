"""Bounded-size sampling that is deterministic across runs and independent of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

_IDS_PER_RANGE = 100
_MAX_RANGE_SAMPLE_IDS = 2_000_000


def sample_documents(
    docs: DataFrame, limit: int, allowed_ids: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and `text` for at most `limit` sampled ids, optionally restricted to those in `allowed_ids`.

    Sampling uses only the ids, so no text is shuffled.
    """
    eligible = (
        docs
        if allowed_ids is None
        else docs.select("doc_id").join(
            allowed_ids.select("doc_id"), "doc_id", "left_semi"
        )
    )
    return docs.select("doc_id", "text").join(
        broadcast(_sample_ids(eligible, limit)), "doc_id", "left_semi"
    )


def compute_range_bounds(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return ascending `doc_id` upper bounds for at most `num_ranges` ranges with roughly equal document counts.

    The last range has no bound. Unlike those of `repartitionByRange`, these bounds are reproducible, and computing
    them reads no text.
    """
    sample = sorted(
        _sample_ids(docs, min(num_ranges * _IDS_PER_RANGE, _MAX_RANGE_SAMPLE_IDS))
        .toArrow()["doc_id"]
        .to_pylist()
    )
    return (
        sorted({sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)})
        if sample
        else []
    )


def _sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` distinct ids with the lowest hashes.

    With a limit alone, every task would send that many ids to a single task. Pre-filtering on a hash threshold
    derived from the row count leaves only about twice the limit in total.
    """
    ids = df.select("doc_id").dropna()
    id_hash = xxhash64("doc_id")
    fraction = (2 * limit + 100) / max(ids.count(), 1)
    return (
        ids.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )

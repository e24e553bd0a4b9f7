import numpy as np

from fieldstream.llm.sampling import compute_range_bounds, sample_documents


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text")
    eligible_docs = docs.filter("doc_id % 7 = 0")
    samples = [
        sorted(
            sample_documents(
                docs.repartition(n_partitions), 50, eligible_docs
            ).collect()
        )
        for n_partitions in (1, 9)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert all(row.doc_id % 7 == 0 for row in samples[0])


def test_ranges_are_balanced_for_skewed_ids(spark):
    bounds = compute_range_bounds(
        spark.range(20_000).selectExpr("id * id * id AS doc_id"), 8
    )
    sizes = np.bincount(np.searchsorted(bounds, np.arange(20_000) ** 3))
    assert len(sizes) == 8 and sizes.max() < 1.5 * sizes.mean()

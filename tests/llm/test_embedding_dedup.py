import numpy as np
import pytest

from fieldstream.llm.embedding_dedup import (
    IndexConfig,
    tune_beam_width,
    find_embedding_duplicates,
)
from fieldstream.llm.small_world import SmallWorld
from tests.llm.corpora import find_connected_components, add_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors, labels, threshold):
    candidate_mask = (labels[:, None] == labels) & ~np.eye(len(labels), dtype=bool)
    adjacency = candidate_mask & (unit(vectors) @ unit(vectors).T >= threshold)
    component_ids = find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in enumerate(adjacency.sum(axis=1).tolist())
    ]


@pytest.mark.parametrize(
    "index",
    [IndexConfig(), IndexConfig(shard_components=20_000)],
    ids=["one shard", "several shards"],
)
def test_edge_counts_and_components_match_brute_force(spark, index):
    rng = np.random.default_rng(13)
    base_vectors = rng.standard_normal((2500, 32))
    near_threshold = base_vectors[:300] + 0.38 * rng.standard_normal((300, 32))
    tight_cluster, loose_cluster = (
        base_vectors[i] + noise * rng.standard_normal((400, 32))
        for i, noise in [(0, 0.01), (1, 0.3)]
    )
    chain = np.array(
        [
            np.cos(angle) * base_vectors[2] + np.sin(angle) * base_vectors[3]
            for angle in np.arange(0, 3, 0.2)
        ]
    )
    vectors = np.vstack(
        [
            base_vectors,
            near_threshold,
            tight_cluster,
            loose_cluster,
            chain,
            base_vectors[[4] * 50],
            3 * base_vectors[[4]],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    embeddings_df = spark.createDataFrame(
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist())), SCHEMA
    )

    actual = find_embedding_duplicates(embeddings_df, 0.93, index).collect()

    assert sorted(row[:4] for row in actual) == brute_force_dedup(vectors, labels, 0.93)
    assert actual[0].audited_recall >= index.recall


def test_tuning_increases_beam_width_until_low_quality_graph_reaches_target_recall():
    rng = np.random.default_rng(14)
    vectors = unit(rng.standard_normal((4000, 64))).astype(np.float32)
    queries = unit(vectors[:1000] + 0.04 * rng.standard_normal((1000, 64))).astype(
        np.float32
    )
    graph = SmallWorld.build(vectors, degree=4, width=16)

    def measure_recall(beam_width):
        return (
            (graph.search(queries, beam_width)[0] == np.arange(1000)[:, None])
            .any(axis=1)
            .mean()
        )

    tuned_width, audited_recall = tune_beam_width(
        graph, queries, 0.93, IndexConfig(first_width=8)
    )
    assert len(graph.layers) > 2 and 8 < tuned_width < len(vectors)
    assert (
        measure_recall(8) < 0.9
        and measure_recall(tuned_width) >= 0.98
        and audited_recall >= 0.99
    )


def test_invalid_or_incomparable_rows_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    duplicate_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    embeddings_df = spark.createDataFrame(
        [*unmatched_rows, *duplicate_rows, (None, [1.0, 2.0], 1)], SCHEMA
    )
    embeddings_df = add_conflicting_columns(embeddings_df, "node", "shard", "kept")
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicate_rows
    ]
    actual = find_embedding_duplicates(embeddings_df, 0.93).collect()
    assert sorted((row[:4] for row in actual), key=repr) == sorted(
        [*expected, (None, 0, None, True)], key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(spark.createDataFrame([], SCHEMA), 0.93).collect()
        == []
    )

"""Near-duplicate detection for embeddings, using one small-world graph index per shard.

Identical vectors are deduplicated first. The vectors of each label are hash-partitioned into shards of bounded size,
a graph is built per shard, and every vector is searched in every shard of its label. A task emits only each vector's
edge count and a spanning forest of the edges, so a large cluster of near-duplicates is never materialised as pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from fieldstream.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from fieldstream.llm.linking import union_find, min_id_components
from fieldstream.llm.small_world import LOCKSTEP_BATCH_SIZE, SmallWorld
from fieldstream.scratch import staged, temporary_stages

# The graph uses single precision, so candidates are accepted down to this far below the threshold.
_ROUNDING_TOLERANCE = 1e-4
_EXACT_BLOCK_CELLS = 1 << 20


@dataclass(frozen=True)
class IndexConfig:
    """Build and search parameters for the graph indexes."""

    # Approximate number of vector components per shard, which bounds a task's memory use.
    shard_components: int = 2 << 20
    degree: int = 16
    build_width: int = 48
    # Initial beam width. It doubles until a shard's audited recall reaches `recall`.
    first_width: int = 32
    recall: float = 0.99
    audit_queries: int = 256


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, `kept` and `audited_recall` for each row of `embeddings`.

    Two rows share an edge if they have the same `label` and the double-precision cosine similarity of their
    `embedding`s is at least `threshold`. Edges are undirected and have no false positives; `audited_recall` is the
    lowest recall measured on any shard against brute force. `component_id` is the smallest id in the row's connected
    component, and only that vector is marked as `kept`.

    A row has no edges if its id or label is null, or if its vector is null, empty, zero or has a null or non-finite
    component. Vectors of different lengths aren't compared. Repeated rows are treated like any other duplicates.
    Empty input gives empty output, and other columns are ignored.
    """
    vectors_df = _add_comparison_keys(embeddings)
    with temporary_stages(embeddings.sparkSession) as stage:
        by_vector = vectors_df.dropna(subset="twin").groupBy(
            "twin", "space", "embedding"
        )
        distinct_df = stage(
            by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        total_size = F.sum(greatest(size("embedding"), lit(2 * config.degree)))
        spaces_df = stage(
            distinct_df.groupBy("space").agg(
                ceil(total_size / config.shard_components).alias("shards")
            )
        )
        graphs_df = stage(
            _build_shard_graphs(
                distinct_df.drop("twin").join(spaces_df, "space"), config
            )
        )
        search_df = stage(_search_all_shards(graphs_df, threshold, config))
        edges_df, [recall] = (
            search_df.filter("links > 0"),
            search_df.agg(coalesce(F.min("recall"), lit(1.0))).first(),
        )

        nodes_df = (
            distinct_df.select("twin", "node", "copies")
            .join(
                edges_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(min_id_components(edges_df, stage), "node", "left")
        )
        result_df = vectors_df.join(nodes_df, "twin", "left").select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            coalesce("component_id", "node", "vec_id").alias("component_id"),
        )
        is_kept = col("vec_id").eqNullSafe(col("component_id"))
        return staged(result_df).withColumns(
            {"kept": is_kept, "audited_recall": lit(recall)}
        )


def _add_comparison_keys(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key `space` and, for valid vectors, the 128-bit exact-duplicate key `twin`."""
    df = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>"), "label"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        is_finite
        & exists("embedding", lambda value: value != 0)
        & isnotnull("label")
        & isnotnull("vec_id")
    )
    dedup_key = struct(
        xxhash64("label", "embedding").alias("high"),
        xxhash64("embedding", "label").alias("low"),
    )
    blocking_key = xxhash64("label", size("embedding"))
    return df.select(
        "vec_id",
        "embedding",
        blocking_key.alias("space"),
        when(is_valid, dedup_key).alias("twin"),
    )


def _build_shard_graphs(vectors_df: DataFrame, config: IndexConfig) -> DataFrame:
    """Add each vector's `shard` and its `neighbours` in that shard's graph, ordered from the bottom layer up."""

    def build_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        graph = SmallWorld.build(
            _Vectors(table).units, config.degree, config.build_width
        )
        node_ids = np.concatenate(
            [np.arange(len(layer)) for layer in reversed(graph.layers)]
        )
        adjacency = np.vstack(graph.layers[::-1])[np.argsort(node_ids, kind="stable")]
        return table.append_column(
            "neighbours",
            to_binary_array(
                adjacency,
                lengths_to_offsets(np.bincount(node_ids)) * adjacency.shape[1],
            ),
        )

    sharded_df = vectors_df.withColumn(
        "draw", xxhash64("node", "embedding")
    ).withColumn("shard", pmod("draw", "shards"))
    schema = f"{sharded_df.schema.toNullable().toDDL()}, neighbours binary"
    return sharded_df.groupBy("space", "shard").applyInArrow(build_graph, schema)


def _search_all_shards(
    graphs_df: DataFrame, threshold: float, config: IndexConfig
) -> DataFrame:
    """For each shard pair, return every `node` with its edge count (`links`) and its component root (`other`).

    Nodes without edges are dropped, except the first, so that every shard pair reports its audited `recall`.
    """

    def search_shard_pair(lower_table: pa.Table, higher_table: pa.Table) -> pa.Table:
        shards = [
            _Shard(table, threshold, config)
            for table in (lower_table, higher_table)
            if len(table)
        ]
        nodes, copies = (
            np.concatenate([getattr(shard, name) for shard in shards])
            for name in ("nodes", "copies")
        )
        roots = np.arange(len(nodes))
        edge_counts = np.zeros(len(nodes), np.int64)
        is_self_pair = (
            len(lower_table) > 0
            and lower_table["shard"][0] == lower_table["partner"][0]
        )
        for left, right in (
            _find_edges(shards[0], shards[-1])
            if is_self_pair or len(shards) == 2
            else ()
        ):
            right = right + len(nodes) - len(shards[-1].nodes)
            left, right = left[left < right], right[left < right]
            np.add.at(edge_counts, left, copies[right])
            np.add.at(edge_counts, right, copies[left])
            roots = union_find(roots, left, right)
        recall = np.full(len(nodes), min(shard.recall for shard in shards))
        result = pa.table(
            {
                "node": nodes,
                "other": nodes[roots],
                "links": edge_counts,
                "recall": recall,
            }
        )
        return result.filter((edge_counts > 0) | (np.arange(len(nodes)) == 0))

    shard = col("shard")
    last_shard = col("shards") - 1
    lower_df = graphs_df.withColumn("partner", explode(sequence(shard, last_shard)))
    higher_df = graphs_df.filter(shard > 0).withColumn(
        "partner", explode(sequence(lit(0), shard - 1))
    )
    # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
    higher_df = higher_df.toDF(*lower_df.columns)
    shard_pairs = lower_df.groupBy("space", "shard", "partner").cogroup(
        higher_df.groupBy("space", "partner", "shard")
    )
    return shard_pairs.applyInArrow(
        search_shard_pair, "node bigint, other bigint, links bigint, recall double"
    )


class _Vectors:
    def __init__(self, table: pa.Table):
        values = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        self.exact = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.exact, axis=1)
        self.units = (self.exact / self.norms[:, None]).astype(np.float32)


class _Shard(_Vectors):
    def __init__(self, table: pa.Table, threshold: float, config: IndexConfig):
        table = table.sort_by("draw")
        super().__init__(table)
        self.nodes = table["node"].to_numpy()
        self.copies = table["copies"].to_numpy()
        self.threshold = threshold
        self.index = config
        self.recall = 1.0
        data, offsets = flatten_bytes(table["neighbours"])
        adjacency = data.view(np.int32).reshape(-1, 2 * config.degree)
        offsets = offsets // adjacency[0].nbytes
        levels = np.diff(offsets)
        layers = [
            adjacency[offsets[:-1][levels > level] + level]
            for level in reversed(range(levels[0]))
        ]
        self.graph = SmallWorld(self.units, layers)

    def proposals(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, node) pairs, and a mask of the queries whose matches saturate the beam."""
        width, self.recall = tune_beam_width(
            self.graph, queries, self.threshold, self.index
        )
        pairs, saturated = [], []
        for start in range(0, len(queries), LOCKSTEP_BATCH_SIZE):
            nodes, cosines = self.graph.search(
                queries[start : start + LOCKSTEP_BATCH_SIZE], width
            )
            hits = cosines >= self.threshold - _ROUNDING_TOLERANCE
            saturated.append(_is_beam_saturated(hits))
            hits[saturated[-1]] = False
            pairs.append(np.column_stack([start + np.nonzero(hits)[0], nodes[hits]]))
        return np.vstack(pairs), np.concatenate(saturated)


def tune_beam_width(
    graph: SmallWorld, queries: np.ndarray, threshold: float, config: IndexConfig
) -> tuple[int, float]:
    """Double the beam width until recall against brute force meets the target, and return the width and recall.

    Most queries have no matches, so sampling them says little about recall. The audit therefore also searches
    synthetic probes: graph vectors rotated in a random direction until their similarity to the original is just
    above the threshold.
    """
    rng = np.random.default_rng(len(queries))
    base_vectors = graph.vectors[
        rng.integers(len(graph.vectors), size=config.audit_queries)
    ]
    orthogonal = rng.standard_normal(base_vectors.shape, np.float32)
    orthogonal -= base_vectors * (orthogonal * base_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + 1e-12
    cosine = min(threshold + _ROUNDING_TOLERANCE, 1.0)
    samples = [
        queries[-config.audit_queries :],
        cosine * base_vectors + (1 - cosine**2) ** 0.5 * orthogonal,
    ]
    ground_truth = [
        np.array([(graph.vectors @ query >= threshold).sum() for query in sample])
        for sample in samples
    ]

    def measure_recall(sample: np.ndarray, true_counts: np.ndarray) -> float:
        if not true_counts.any():
            return 1.0
        sample = sample[true_counts > 0]
        true_counts = true_counts[true_counts > 0]
        hits = graph.search(sample, width)[1] >= threshold - _ROUNDING_TOLERANCE
        return float(
            np.where(
                _is_beam_saturated(hits),
                1,
                np.minimum(hits.sum(axis=1) / true_counts, 1),
            ).mean()
        )

    width = config.first_width
    while (
        recall := min(map(measure_recall, samples, ground_truth))
    ) < config.recall and width < len(graph.vectors):
        width *= 2
    return width, recall


def _is_beam_saturated(hits: np.ndarray) -> np.ndarray:
    return 4 * hits.sum(axis=1) > hits.shape[1]


def _find_edges(
    source: _Shard, target: _Shard
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of verified edges from rows of `source` to rows of `target`, without duplicates.

    Each shard is searched in the other's graph, and an edge counts if either direction finds it. A vector that
    saturates its beam may have any number of further matches, so it is brute-forced against the whole other shard.
    """
    forward_pairs, source_saturated = target.proposals(source.units)
    reverse_pairs, target_saturated = (
        (forward_pairs, source_saturated)
        if target is source
        else source.proposals(target.units)
    )
    pairs = np.unique(np.vstack([forward_pairs, reverse_pairs[:, ::-1]]), axis=0)
    pairs = pairs[~source_saturated[pairs[:, 0]] & ~target_saturated[pairs[:, 1]]]
    for block in np.array_split(
        pairs, len(pairs) * source.exact.shape[1] // _EXACT_BLOCK_CELLS + 1
    ):
        left, right = block.T
        cosines = (source.exact[left] * target.exact[right]).sum(axis=1) / (
            source.norms[left] * target.norms[right]
        )
        yield left[cosines >= source.threshold], right[cosines >= source.threshold]
    yield from _brute_force_edges(
        source, np.flatnonzero(source_saturated), target, np.arange(len(target.nodes))
    )
    yield from _brute_force_edges(
        source,
        np.flatnonzero(~source_saturated),
        target,
        np.flatnonzero(target_saturated),
    )


def _brute_force_edges(
    source: _Shard, source_rows: np.ndarray, target: _Shard, target_rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    target_matrix = target.exact[target_rows].T
    for block in np.array_split(
        source_rows, len(source_rows) * len(target_rows) // _EXACT_BLOCK_CELLS + 1
    ):
        cosines = (
            source.exact[block]
            @ target_matrix
            / np.outer(source.norms[block], target.norms[target_rows])
        )
        left, right = np.nonzero(cosines >= source.threshold)
        yield block[left], target_rows[right]

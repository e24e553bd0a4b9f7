"""Connected components within groups of any size, without materialising all pairs."""

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fieldstream.llm.batches import (
    balanced_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from fieldstream.operators.components import connected_components
from fieldstream.scratch import Stage

EDGES_PER_TASK = 200_000

# Takes two arrays of row indices and returns a boolean mask of the pairs that match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the predicate from a table of complete tiles and the tile offsets. Both rows of a pair are in the same tile.
PredicateFactory = Callable[[pa.Table, np.ndarray], PairPredicate]


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find on a batch of edges. `roots` maps each element to the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def components(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Return each edge endpoint (`node` or `other`) as a `node`, labelled with its connected `component`."""
    edges_df = stage(
        edges_df.filter("node != other").select("node", "other").distinct()
    )
    nodes_df = edges_df.select(explode(array("node", "other")).alias("node")).distinct()
    # The more edges a partition holds, the more of the graph is contracted in one iteration.
    num_partitions = max(1, math.ceil(edges_df.count() / EDGES_PER_TASK))
    return stage(
        connected_components(
            nodes_df, edges_df.coalesce(num_partitions), EDGES_PER_TASK
        )
    )


def min_id_components(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Return each `node` that has an edge, with the smallest id in its connected component as `component_id`."""
    components_df = components(edges_df, stage)
    min_ids_df = stage(
        components_df.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return components_df.join(min_ids_df, "component").select("node", "component_id")


def find_spanning_edges(
    members_df: DataFrame,
    payloads_df: DataFrame,
    make_predicate: PredicateFactory,
    block_weight: int,
    stage: Stage,
) -> DataFrame:
    """Return edges (`node`, `other`) that give the same connected components as all matching pairs within each group.

    `members_df` has `group`, `node` and `weight`; `payloads_df` has `node` and any columns the predicate reads. Each
    group is hash-partitioned into blocks of about `block_weight`, and one member, the hub, is replicated to every
    block. A task compares only the pairs in a block that aren't already connected. Members connected to the hub are
    connected to each other across blocks, so a cluster of near-duplicates costs about one comparison per member.
    The unmatched members (flagged `stray`) are then compared with every block of their group, so no match is missed
    however large the group is.
    """
    hub = min_by("node", xxhash64("group", "node")).alias("hub")
    groups_df = members_df.groupBy("group").agg(
        _num_blocks(block_weight).alias("blocks"), hub, F.count("*").alias("size")
    )
    candidates_df = stage(
        members_df.join(stage(groups_df.filter("size > 1").drop("size")), "group")
    )

    block_ids = when(col("node") == col("hub"), _all_block_ids("blocks")).otherwise(
        array(_assign_block("blocks"))
    )
    blocks_df = candidates_df.withColumn("block", explode(block_ids))
    tiles_df = blocks_df.withColumns(
        {"tile": xxhash64("group", "block"), "side": col("node")}
    )
    block_edges_df = stage(
        _connect_tiles(tiles_df, payloads_df, make_predicate, block_weight)
    )
    unmatched_df = block_edges_df.filter("stray").select("group", "node")
    if unmatched_df.isEmpty():
        return block_edges_df.select("node", "other")

    unmatched_df = candidates_df.join(unmatched_df, ["group", "node"], "left_semi")
    unmatched_groups_df = stage(
        unmatched_df.groupBy("group").agg(
            _num_blocks(block_weight).alias("stray_blocks")
        )
    )
    left_df = unmatched_df.join(unmatched_groups_df, "group").withColumn(
        "block", explode(_all_block_ids("blocks"))
    )
    right_df = candidates_df.join(unmatched_groups_df, "group").withColumn(
        "stray_block", explode(_all_block_ids("stray_blocks"))
    )
    cross_block_df = left_df.withColumns(
        {"stray_block": _assign_block("stray_blocks"), "side": lit(0)}
    ).unionByName(
        right_df.withColumns({"block": _assign_block("blocks"), "side": lit(1)})
    )
    tiles_df = cross_block_df.withColumn(
        "tile", xxhash64("group", "block", "stray_block")
    )
    return block_edges_df.unionByName(
        _connect_tiles(tiles_df, payloads_df, make_predicate, block_weight)
    ).select("node", "other")


def _num_blocks(block_weight: int) -> Column:
    return ceil(F.sum(least("weight", lit(block_weight))) / block_weight)


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(num_blocks_col) - 1)


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))


def _connect_tiles(
    tiles_df: DataFrame,
    payloads_df: DataFrame,
    make_predicate: PredicateFactory,
    batch_weight: int,
) -> DataFrame:
    """Return each node that is connected to an `other` node in its tile or is flagged `stray`.

    A node is flagged if its group has multiple blocks and it isn't connected to the hub.
    """

    def connect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches, batch_weight):
            group, node, hub, num_blocks = (
                table[name].to_numpy() for name in ("group", "node", "hub", "blocks")
            )
            offsets = run_offsets(table["tile"].to_numpy())
            roots = _find_component_roots(
                offsets, table["side"].to_numpy(), make_predicate(table, offsets)
            )
            is_unmatched = (num_blocks > 1) & ~np.isin(roots, roots[node == hub])
            edges = pa.record_batch(
                {
                    "group": group,
                    "node": node,
                    "other": node[roots],
                    "stray": is_unmatched,
                }
            )
            yield edges.filter(is_unmatched | (node != node[roots]))

    partitioned_df = (
        tiles_df.join(payloads_df, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return partitioned_df.mapInArrow(
        connect_partition, "group bigint, node bigint, other bigint, stray boolean"
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], batch_weight: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile into tables of complete tiles, each with a total weight of about `batch_weight`."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        starts = run_offsets(table["tile"].to_numpy())[:-1]
        for tile_slice in balanced_slices(
            np.diff(lengths_to_offsets(table["weight"].to_numpy())[starts]),
            batch_weight,
        ):
            yield table[starts[tile_slice.start] : starts[tile_slice.stop]]
        pending = table[starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_component_roots(
    offsets: np.ndarray, sides: np.ndarray, is_match: PairPredicate
) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    Rows are compared at distance 1, 2, 3 and so on, vectorised across all tiles.
    """
    tile_ids = offsets_to_segment_ids(offsets)
    roots = np.arange(len(tile_ids))
    active = np.arange(len(tile_ids))
    for distance in count(1):
        active = active[active + distance < offsets[tile_ids[active] + 1]]
        if not len(active):
            return roots
        left = active[
            (roots[active] != roots[active + distance])
            & (sides[active] != sides[active + distance])
        ]
        left = left[is_match(left, left + distance)] if len(left) else left
        if len(left):
            roots = union_find(roots, left, left + distance)
            is_disconnected = np.maximum.reduceat(roots, offsets[:-1]) > offsets[:-1]
            active = active[is_disconnected[tile_ids[active]]]

"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from fieldstream.scratch import staged
from fieldstream.sources.tasks import map_records


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_chunk: int = 200_000
) -> DataFrame:
    """Add a `component` id to `nodes`, shared by all `node` ids that are connected by a path in `edges`.

    `edges` has the columns `node` and `other`. In each iteration, tasks run union-find on chunks of edges, and every
    node is merged into the lowest-hashed node that any chunk connects it to. Even with one edge per chunk, rehashing
    on each iteration shrinks a long path by a constant factor, so the number of iterations is at most logarithmic
    in the size of the largest component.
    """

    def find_local_roots(rows: Iterator[tuple]) -> Iterator[tuple]:
        while chunk := list(islice(rows, edges_per_chunk)):
            yield from _union_find_roots(chunk)

    edges = edges.select("node", "other").filter("node != other")
    mappings = [nodes.withColumn("component", col("node"))]
    while not edges.isEmpty():
        hashed = edges.withColumns(
            {
                f"{end}_hash": xxhash64(end, lit(len(mappings)))
                for end in ("node", "other")
            }
        )
        local_roots = map_records(
            hashed, find_local_roots, "node bigint, hash bigint, component bigint"
        )
        # A checkpoint would retain the plan's size estimate, which the joins below would cube on every iteration.
        mapping = staged(
            local_roots.groupBy("node").agg(
                min_by("component", "hash").alias("component")
            )
        )
        mappings.append(mapping)
        edges = staged(
            edges.join(mapping.toDF("node", "new_node"), "node")
            .join(mapping.toDF("other", "new_other"), "other")
            .selectExpr(
                "least(new_node, new_other) AS node",
                "greatest(new_node, new_other) AS other",
            )
            .filter("node != other")
            .distinct()
        )

    # Resolve in reverse so that the smaller, later mappings are joined first and the full node list only once.
    resolved = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(resolved.toDF("component", "final"), "component", "left")
        resolved = joined.withColumn(
            "component", coalesce("final", "component")
        ).select(mapping.columns)
    return resolved


def _union_find_roots(edges: list[tuple]) -> Iterator[tuple]:
    """Run union-find on one chunk, yielding each node with the hash and id of its component's lowest-hashed node."""
    parents = {}

    def find_root(member: tuple) -> tuple:
        while (parent := parents.setdefault(member, member)) != member:
            parents[member] = parents[parent]
            member = parent
        return member

    for node, other, node_hash, other_hash in edges:
        lower_root, higher_root = sorted(
            [find_root((node_hash, node)), find_root((other_hash, other))]
        )
        parents[higher_root] = lower_root
    return ((member[1], *find_root(member)) for member in parents)

"""Helpers for inspecting Spark physical plans."""

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the columns that pass through a shuffle or broadcast exchange."""
    exchange_inputs = re.findall(
        r"^\(\d+\) (?:Broadcast)?Exchange\nInput \[\d+]: (.*)",
        get_physical_plan(df),
        re.MULTILINE,
    )
    return set(re.findall(r"(\w+)#", "".join(exchange_inputs)))


def is_cache_materialized(df: DataFrame) -> bool:
    """Return whether every partition of a persisted DataFrame has been materialized."""
    cache_entry = (
        df.sparkSession._jsparkSession.sharedState()
        .cacheManager()
        .lookupCachedData(df._jdf)
    )
    return (
        cache_entry.get()
        .cachedRepresentation()
        .cacheBuilder()
        .isCachedColumnBuffersLoaded()
    )


def get_max_operator_output_rows(df: DataFrame, node_name: str | None = None) -> int:
    """Run the query and return the largest output row count of any operator, optionally filtered by `node_name`."""
    df.collect()
    max_rows = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.metrics().contains("numOutputRows") and node_name in (
            None,
            node.nodeName(),
        ):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
    return max_rows

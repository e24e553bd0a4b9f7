"""Pass a caller's columns through an operator without name collisions."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def alias_passthrough_columns(
    df: DataFrame, *used_cols: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return `df` with positional aliases for all but `used_cols`, and a function that restores the original names."""
    canonical_names = {name.lower(): name for name in used_cols}
    aliases = [
        canonical_names.get(name.lower(), f"carried_{position}")
        for position, name in enumerate(df.columns)
    ]
    original_names = dict(zip(aliases, df.columns))
    return df.toDF(*aliases), lambda result: result.toDF(
        *(original_names.get(name, name) for name in result.columns)
    )

"""Column expressions that validate rows against a table's constraints before they are written."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, when

from fieldstream.tables import TEXT_LIMITS, Table


def first_violated_rule(table: Table, columns: Collection[str]) -> Column:
    """Return an error message for the first constraint on `columns` that a row violates, or null if there is none."""
    required = [name for name in (*table.key, *table.required) if name in columns]
    limits = {
        name: limit
        for name, limit in TEXT_LIMITS.get(table, {}).items()
        if name in columns
    }
    return coalesce(
        *(
            when(col(name).isNull(), f"{name} is missing or malformed")
            for name in required
        ),
        *(
            when(length(name) > limit, f"{name} is over {limit} characters")
            for name, limit in limits.items()
        ),
    )

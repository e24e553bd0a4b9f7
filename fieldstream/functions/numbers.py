"""Strict number parsing. NaN and infinite values are treated as missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from fieldstream.functions.columns import ColumnOrName, to_column

DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. A single NaN would otherwise propagate to `avg` and `max`."""
    value = to_column(value)
    return when(F.abs(value) < math.inf, value)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number. A plain cast would also accept `NaN`, `1d`, `0x1p3` and surrounding whitespace."""
    text = to_column(text)
    return when(
        text.rlike(rf"^{DECIMAL_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer, returning null if it is malformed or overflows a bigint."""
    text = to_column(text)
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero, e.g. for counts and sums after an outer join."""
    return coalesce(value, lit(0))

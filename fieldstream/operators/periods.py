"""Filters that support predicate pushdown. Time filters also prune partitions if the input has a `day` column."""

from datetime import date, datetime
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from fieldstream.functions.columns import ColumnOrName
from fieldstream.functions.times import TimestampLike, as_utc, utc_day, utc_midnight

# Cap the number of ranges in a time filter, since every scanned row is evaluated against them.
_MAX_DAY_RANGES = 16


def between(
    df: DataFrame, col_name: str, start: date | None, end: date | None
) -> DataFrame:
    """Filter to rows where `col_name` is between `start` and `end`, inclusive. None leaves that side unbounded."""
    if start and end and start > end:
        raise ValueError(f"the start ({start}) is after the end ({end})")
    if start:
        df = df.filter(col(col_name) >= start)
    return df.filter(col(col_name) <= end) if end else df


def filter_time_range(
    df: DataFrame,
    start: TimestampLike | None,
    end: TimestampLike | None,
    time_col: str = "date_time",
) -> DataFrame:
    """Filter to rows with a timestamp between `start` and `end`, inclusive."""
    start, end = (bound and as_utc(bound) for bound in (start, end))
    df = between(df, time_col, start, end)
    return (
        between(df, "day", start and start.date(), end and end.date())
        if "day" in df.columns
        else df
    )


def filter_date_range(
    df: DataFrame, first_day: date, last_day: date, time_col: str = "date_time"
) -> DataFrame:
    """Filter to rows on the UTC days from `first_day` to `last_day`, inclusive."""
    return filter_time_range(
        df, first_day, datetime.combine(last_day, datetime.max.time()), time_col
    )


def collect_distinct_dates(df: DataFrame, date_col: ColumnOrName) -> list[int]:
    """Collect the distinct non-null dates in ascending order. The date range bounds the result size, not the row count.

    Dates are returned as days since the epoch, because a mistyped year can be out of range for a Python date.
    """
    return sorted(
        epoch_day
        for [epoch_day] in df.select(unix_date(date_col)).distinct().collect()
        if epoch_day is not None
    )


def filter_to_incoming_days(
    existing_df: DataFrame, incoming_df: DataFrame, time_col: str = "date_time"
) -> DataFrame:
    """Filter `existing_df` to the UTC days present in `incoming_df`, so that a small load avoids a full table scan."""
    return filter_to_days(
        existing_df, collect_distinct_dates(incoming_df, utc_day(time_col)), time_col
    )


def filter_to_days(
    df: DataFrame, epoch_days: list[int], time_col: str = "date_time"
) -> DataFrame:
    """Filter to rows on the given UTC days, which must be days since the epoch in ascending order.

    Each run of consecutive days gets its own range predicate, so an outlier date doesn't force a scan of all the
    days in between.
    """
    if not epoch_days:
        return df.limit(0)
    day = col("day") if "day" in df.columns else utc_day(time_col)
    range_predicates = (
        (col(time_col) >= utc_midnight(_epoch_day_to_date(first)))
        & (col(time_col) < utc_midnight(_epoch_day_to_date(last + 1)))
        for first, last in _merge_day_ranges(epoch_days)
    )
    return df.filter(
        reduce(or_, range_predicates)
        & day.isin([_epoch_day_to_date(epoch_day) for epoch_day in epoch_days])
    )


def _merge_day_ranges(epoch_days: list[int]) -> list[tuple[int, int]]:
    """Group sorted consecutive days into (first, last) ranges, merging the closest to stay within `_MAX_DAY_RANGES`."""
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(epoch_days)
        if next_day - prev_day > 1
    ]
    largest_gaps = nlargest(_MAX_DAY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = sorted([epoch_days[0], *chain.from_iterable(largest_gaps), epoch_days[-1]])
    return list(zip(bounds[::2], bounds[1::2]))


def _epoch_day_to_date(epoch_day: int) -> Column:
    return date_from_unix_date(lit(epoch_day))


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Filter to rows whose columns equal the given values, skipping any filter whose value is None."""
    for col_name, value in filters.items():
        if value is not None:
            df = df.filter(col(col_name) == value)
    return df

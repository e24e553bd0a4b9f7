"""The materialized daily summary per station. Once built, every job that inserts or updates readings refreshes it."""

from pyspark.sql import DataFrame

from fieldstream.functions.times import utc_day
from fieldstream.operators.rollups import summarise_days
from fieldstream.scratch import cached
from fieldstream.sources.warehouse import Transaction, Warehouse, get_partition_values
from fieldstream.tables import DAILY_SUMMARY, READINGS


def build_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Rebuild the daily summary from all stored readings."""
    with warehouse.transaction() as transaction:
        return transaction.replace(
            DAILY_SUMMARY, summarise_days(transaction.read(READINGS))
        )


def refresh_daily_summary(transaction: Transaction, changed_df: DataFrame) -> None:
    """Recompute only the (station, day) rows affected by `changed_df`, the readings changed in this transaction.

    Recomputing instead of applying a delta also handles updated values and is idempotent.
    """
    if transaction.has(DAILY_SUMMARY):
        affected_keys = changed_df.select(
            "station_id", utc_day("date_time").alias("day")
        ).distinct()
        summary_df = summarise_days(
            transaction.read(READINGS, get_partition_values(READINGS, changed_df))
        )
        with cached(
            summary_df.join(affected_keys, list(DAILY_SUMMARY.key), "left_semi")
        ) as refreshed_df:
            transaction.merge(DAILY_SUMMARY, refreshed_df)

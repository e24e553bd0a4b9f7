"""Plans for parcels, field records, and parcel-level imagery and weather analytics."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldstream.functions.legends import VEGETATION
from fieldstream.jobs import parcels as parcel_jobs
from fieldstream.jobs import records as record_jobs
from fieldstream.operators import index_values, parcel_weather, parcels, records
from fieldstream.plans.inputs import read_table, read_tables
from fieldstream.scratch import new_scratch_path, staged
from fieldstream.sources.exports import write_csv, write_feature_collections
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import (
    CATALOGUE,
    FIELD_RECORDS,
    PARCELS,
    PAYLOADS,
    READINGS,
    STATIONS,
)


def parcel_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 20,
    order_by: str = "hectares",
    descending: bool = True,
    include_inactive: bool = False,
) -> DataFrame:
    """Paginate each area's parcels, returning the page number and position of every parcel."""
    return parcels.paginate_parcels(
        read_table(spark, data_dir, PARCELS),
        page_size,
        order_by,
        descending,
        include_inactive,
    )


def export_parcels_geojson(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the active parcels as one GeoJSON file per area and return the features."""
    features = parcels.to_geojson_features(read_table(spark, data_dir, PARCELS))
    write_feature_collections(features, folder or new_scratch_path(spark, "geojson"))
    return features.drop("feature_count")


def add_parcels_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the uploaded parcel batches that have no invalid entries and return each batch's outcome."""
    return parcel_jobs.add_parcel_batches(
        Warehouse.copy_of(spark, data_dir), read_table(spark, data_dir, PAYLOADS)
    )


def bulk_update_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the uploaded variety and sowing date updates to all parcels in the targeted units."""
    updated_parcels = parcel_jobs.apply_edits(
        Warehouse.copy_of(spark, data_dir), read_table(spark, data_dir, PAYLOADS)
    )
    return updated_parcels.select("parcel_id", "variety", "sown_on", "edits")


def sync_parcel_sets(
    spark: SparkSession, data_dir: str, compare_only: bool = False
) -> DataFrame:
    """Upsert and deactivate parcels so that each area matches its latest uploaded set."""
    return parcel_jobs.sync_sets(
        Warehouse.copy_of(spark, data_dir),
        read_table(spark, data_dir, PAYLOADS),
        compare_only,
    )


def filter_harvest_records(
    spark: SparkSession,
    data_dir: str,
    seasons: Collection[int],
    varieties: Collection[str],
    min_amount: float,
    max_amount: float,
) -> DataFrame:
    """Filter harvest records by season, variety and yield range."""
    harvests = records.filter_records(
        *read_tables(spark, data_dir, FIELD_RECORDS, PARCELS),
        one_of={"kind": ["harvest"], "season": seasons, "variety": varieties},
        between={"amount": (min_amount, max_amount)},
    )
    return harvests.select(
        "record_id", "parcel_id", "area_id", "code", "variety", "season", "amount"
    )


def export_field_records(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    area_id: int | None = None,
    parcel_id: int | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Export the parcels' field records as CSV, partitioned by area and kind."""
    tables = read_tables(spark, data_dir, FIELD_RECORDS, PARCELS)
    export_df = staged(
        records.prepare_records_for_export(*tables, area_id, parcel_id, kind)
    )
    write_csv(
        export_df,
        folder or new_scratch_path(spark, "field-records"),
        split_by=["area_id", "kind"],
        order=["record_id"],
    )
    return export_df


def load_field_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded records into one table per kind and return each record's outcome."""
    return record_jobs.load_records(
        Warehouse.copy_of(spark, data_dir), read_table(spark, data_dir, FIELD_RECORDS)
    )


def fan_out_unit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out unit-level records to every parcel in the unit."""
    parcel_records = record_jobs.fan_out(
        Warehouse.copy_of(spark, data_dir), read_table(spark, data_dir, FIELD_RECORDS)
    )
    return parcel_records.select(
        "record_id", "parcel_id", "area_id", "kind", "season", "record_date", "amount"
    )


def bulk_edit_field_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the uploaded updates and deletes to the field records."""
    return record_jobs.apply_edits(
        Warehouse.copy_of(spark, data_dir), read_table(spark, data_dir, PAYLOADS)
    )


def area_values_in_range(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    """Return the vendor's latest index value per parcel, date and product within a date range."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return parcel_jobs.read_index_values(
        warehouse, read_table(spark, data_dir, PAYLOADS), start, end
    )


def parcel_value_histogram(
    spark: SparkSession,
    data_dir: str,
    product_name: str = "ndvi",
    edges: Sequence[float] = VEGETATION.edges,
    labels: Sequence[str] = VEGETATION.labels,
    parcel_ids: Collection[int] | None = None,
) -> DataFrame:
    """Count the parcels in each index value bin, per area and date."""
    latest_values = index_values.get_latest_values(
        index_values.parse_value_lines(read_table(spark, data_dir, PAYLOADS))
    )
    parcels_df = read_table(spark, data_dir, PARCELS)
    return index_values.compute_value_histogram(
        latest_values, parcels_df, product_name, edges, labels, parcel_ids
    )


def product_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's share of land in each value range, and its cloud cover, per product and date."""
    return index_values.parse_product_date_ranges(read_table(spark, data_dir, PAYLOADS))


def nearest_station_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each parcel's nearest station and flag whether it matches the assigned station."""
    return parcel_weather.nearest_station_per_parcel(
        *read_tables(spark, data_dir, PARCELS, STATIONS)
    )


def weather_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the weather in each image's area during the week before the image date."""
    return parcel_weather.weather_before_images(
        *read_tables(spark, data_dir, CATALOGUE, PARCELS, READINGS)
    )


def parcel_weekly_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total rainfall plus irrigation per parcel and week."""
    return parcel_weather.compute_parcel_weekly_water(
        *read_tables(spark, data_dir, PARCELS, FIELD_RECORDS, READINGS)
    )

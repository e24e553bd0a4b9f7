"""CLI wrappers for the jobs. Each takes a warehouse and plain values only. See `cli` for how they are invoked."""

from collections.abc import Collection
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import DataFrame

from fieldstream.functions.object_keys import PARTITION_YEAR
from fieldstream.jobs import (
    areas,
    daily_summary,
    image_loads,
    image_store,
    maintenance,
    parcels,
    predictions,
    readings,
    records,
    render_orders,
    stations,
    tiered_store,
)
from fieldstream.operators.reports import REPORT_TIME_ZONE
from fieldstream.sources.data_folder import read_table, read_tables, stream_table
from fieldstream.sources.files import read_object_buckets
from fieldstream.sources.reports import read_report_csv, write_report_csv
from fieldstream.sources.warehouse import Warehouse
from fieldstream.streaming import alerts, ingest, leaf_uploads, summaries
from fieldstream.streaming.ingest import POLLING_INTERVAL_SECONDS
from fieldstream.tables import (
    AREAS,
    CATALOGUE,
    FIELD_RECORDS,
    LEGENDS,
    OBJECTS,
    PARCELS,
    PAYLOADS,
    PHOTOS,
    POLLS,
    READINGS,
    REJECTED_REPORT_ROWS,
    RENDER_REQUESTS,
    get_table_by_name,
)

STREAMS = {
    "heartbeat": (ingest.start_heartbeat, POLLS),
    "hourly-temperature": (summaries.start_hourly_temperature, READINGS),
    "daily-summary": (summaries.start_daily_summary, READINGS),
    "weekly-rain": (summaries.start_weekly_precipitation, READINGS),
    "outages": (alerts.start_outage_alerts, READINGS),
    "rain-events": (alerts.start_rain_events, READINGS),
}


def _read_payloads(warehouse: Warehouse, landing: str) -> DataFrame:
    return read_table(warehouse.spark, landing, PAYLOADS)


def init(warehouse: Warehouse, data: str) -> None:
    """Initialize a new warehouse from the tables in a data folder."""
    Warehouse.copy_of(warehouse.spark, data, warehouse.root)


def show(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a table."""
    return warehouse.read(get_table_by_name(table))


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact a table that has accumulated many small files."""
    maintenance.compact(warehouse, get_table_by_name(table))


def load_stations(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load stations from a folder of JSON station lists."""
    return stations.load_station_lists(warehouse, folder)


def load_local_stations(warehouse: Warehouse, landing: str) -> DataFrame:
    """Load the local stations uploaded by farms."""
    return stations.load_local_stations(warehouse, _read_payloads(warehouse, landing))


def delete_retired_stations(warehouse: Warehouse, silent_since: datetime) -> DataFrame:
    """Delete stations that have stopped reporting, along with their readings."""
    return stations.delete_retired_stations(warehouse, silent_since)


def load_reports(
    warehouse: Warehouse,
    folder: str,
    time_zone: str = REPORT_TIME_ZONE,
    workbooks: bool = False,
) -> DataFrame:
    """Load new readings from a folder of CSV reports or workbooks."""
    return readings.load_report_folder(warehouse, folder, time_zone, workbooks)


def merge_corrections(
    warehouse: Warehouse, folder: str, time_zone: str = REPORT_TIME_ZONE
) -> DataFrame:
    """Merge corrections from a folder of re-exported CSV reports into the stored readings."""
    return readings.merge_corrections(
        warehouse, read_report_csv(warehouse.spark, folder), time_zone
    )


def export_quarantine(warehouse: Warehouse, folder: str) -> None:
    """Export rejected report rows as CSV so they can be fixed and reloaded."""
    write_report_csv(warehouse.read(REJECTED_REPORT_ROWS), folder)


def build_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Build the daily summary per station. Later loads update it incrementally."""
    return daily_summary.build_daily_summary(warehouse)


def live_ingest(
    warehouse: Warehouse,
    landing: str,
    interval: int = POLLING_INTERVAL_SECONDS,
    once: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Run the streaming publisher and consumer on incoming polls."""
    polls = stream_table(warehouse.spark, landing, POLLS, files_per_batch)
    ingest.run_live_ingest(polls, warehouse, None if once else interval)


def stream(
    warehouse: Warehouse,
    job: Literal[
        "heartbeat",
        "hourly-temperature",
        "daily-summary",
        "weekly-rain",
        "outages",
        "rain-events",
    ],
    landing: str,
    interval: int = POLLING_INTERVAL_SECONDS,
    once: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming query that updates a summary or alert table from incoming polls or readings."""
    start_query, table = STREAMS[job]
    stream_df = stream_table(warehouse.spark, landing, table, files_per_batch)
    start_query(stream_df, warehouse, None if once else interval).awaitTermination()


def refresh_areas(warehouse: Warehouse, landing: str) -> DataFrame:
    """Insert the vendor's new areas and products."""
    return areas.refresh_areas(warehouse, _read_payloads(warehouse, landing))


def delete_inactive_areas(warehouse: Warehouse, landing: str) -> DataFrame:
    """Delete areas that the vendor has deactivated."""
    return areas.delete_inactive_areas(warehouse, _read_payloads(warehouse, landing))


def load_images(
    warehouse: Warehouse,
    landing: str,
    start: date,
    end: date,
    area_name: str | None = None,
    partition_year: int = PARTITION_YEAR,
) -> DataFrame:
    """Store and catalogue the images in a date range, for one area or all active areas."""
    payloads = _read_payloads(warehouse, landing)
    if area_name is None:
        return image_loads.load_date_range(
            warehouse, payloads, start, end, partition_year
        )
    return image_loads.load_area(
        warehouse, payloads, area_name, start, end, partition_year
    )


def load_recent_images(
    warehouse: Warehouse,
    landing: str,
    run_date: date | None = None,
    partition_year: int = PARTITION_YEAR,
) -> DataFrame:
    """Store and catalogue the images from the last ten days."""
    run_date = run_date or datetime.now(UTC).date()
    return image_loads.load_last_ten_days(
        warehouse, _read_payloads(warehouse, landing), run_date, partition_year
    )


def import_buckets(warehouse: Warehouse, hot: str, cold: str) -> None:
    """Upsert the image files from existing hot and cold buckets into the warehouse."""
    with warehouse.transaction() as transaction:
        transaction.upsert(
            OBJECTS,
            read_object_buckets(warehouse.spark, {"hot": hot, "cold": cold}),
            in_ranges=True,
        )


def build_tiered_store(
    warehouse: Warehouse, hot: str, cold: str, catalogue: str
) -> DataFrame:
    """Copy hot images, cold images and the catalogue to separate storage locations."""
    store = tiered_store.TieredStore.at(warehouse.spark, hot, cold, catalogue)
    return store.build(*map(warehouse.snapshot().read, (OBJECTS, CATALOGUE)))


def fetch_image(
    warehouse: Warehouse,
    area_name: str,
    product_name: str,
    day: date,
    folder: str,
    partition_year: int = PARTITION_YEAR,
) -> DataFrame:
    """Download one image into a new folder."""
    return tiered_store.download_images(
        lambda tier: warehouse.read(OBJECTS, [tier]),
        area_name,
        product_name,
        [day],
        folder,
        partition_year,
    )


def build_composites(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Merge each month's rasters into a cloud-free composite."""
    return image_store.build_composites(warehouse, since)


def retier_images(warehouse: Warehouse, partition_year: int) -> DataFrame:
    """Move images dated before the partition year to the cold tier."""
    return image_store.retier(warehouse, partition_year)


def export_archives(
    warehouse: Warehouse,
    folder: str,
    tier: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Export images as one zip archive per tier, area and product."""
    return image_store.export_archives(warehouse.read(OBJECTS), folder, tier, prefix)


def export_files(
    warehouse: Warehouse,
    folder: str,
    tier: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Export images as individual files."""
    return image_store.export_files(warehouse.read(OBJECTS), folder, tier, prefix)


def clip_rasters(warehouse: Warehouse) -> DataFrame:
    """Clip each raster to the parcels in its area."""
    return image_store.clip_to_parcels(warehouse)


def render_images(
    warehouse: Warehouse,
    folder: str,
    area_name: str | None = None,
    product_name: str | None = None,
    start: date | None = None,
    end: date | None = None,
    parcel_ids: Collection[int] | None = None,
) -> DataFrame:
    """Render colour images of parcels and export them as zip archives."""
    tables = map(warehouse.snapshot().read, (OBJECTS, AREAS, PARCELS))
    return image_store.render_colour_images(
        *tables, folder, area_name, product_name, start, end, parcel_ids
    )


def render_requests(warehouse: Warehouse, landing: str, folder: str) -> DataFrame:
    """Render colour images using the render requests and legends in the landing folder."""
    inputs = read_tables(warehouse.spark, landing, RENDER_REQUESTS, LEGENDS)
    return render_orders.render_orders(
        *inputs, *map(warehouse.snapshot().read, (OBJECTS, AREAS, PARCELS)), folder
    )


def add_parcels(warehouse: Warehouse, landing: str) -> DataFrame:
    """Insert the uploaded parcel batches."""
    return parcels.add_parcel_batches(warehouse, _read_payloads(warehouse, landing))


def edit_parcels(warehouse: Warehouse, landing: str) -> DataFrame:
    """Apply the uploaded unit-level parcel edits."""
    return parcels.apply_edits(warehouse, _read_payloads(warehouse, landing))


def sync_parcels(
    warehouse: Warehouse, landing: str, compare_only: bool = False
) -> DataFrame:
    """Sync each area's parcels with its latest uploaded set."""
    return parcels.sync_sets(
        warehouse, _read_payloads(warehouse, landing), compare_only
    )


def load_records(warehouse: Warehouse, landing: str) -> DataFrame:
    """Insert the uploaded farm records."""
    return records.load_records(
        warehouse, read_table(warehouse.spark, landing, FIELD_RECORDS)
    )


def fan_out_records(warehouse: Warehouse, landing: str) -> DataFrame:
    """Fan out unit-level records to each parcel in the unit."""
    return records.fan_out(
        warehouse, read_table(warehouse.spark, landing, FIELD_RECORDS)
    )


def edit_records(warehouse: Warehouse, landing: str) -> DataFrame:
    """Apply the uploaded updates and deletes to the farm records."""
    return records.apply_edits(warehouse, _read_payloads(warehouse, landing))


def train_leaf_model(warehouse: Warehouse, cutoff: datetime, model: str) -> DataFrame:
    """Train the leaf health model and save it to a new file."""
    return predictions.train_leaf_model(warehouse, cutoff, model)


def score_photos(
    warehouse: Warehouse, folder: str, model: str | None = None
) -> DataFrame:
    """Classify a folder of leaf photos, with a saved model or by their mean colour."""
    model_and_classes = (
        predictions.load_leaf_model(warehouse.spark, model) if model else ()
    )
    return predictions.score_photo_folder(warehouse, folder, *model_and_classes)


def monitor_photos(
    warehouse: Warehouse,
    landing: str,
    model: str | None = None,
    interval: int = 60,
    once: bool = False,
) -> None:
    """Classify incoming leaf photos and update the daily counts of findings."""
    model_and_classes = (
        predictions.load_leaf_model(warehouse.spark, model) if model else ()
    )
    uploads = stream_table(warehouse.spark, landing, PHOTOS)
    monitor = leaf_uploads.start_leaf_monitor(
        uploads, warehouse, None if once else interval, *model_and_classes
    )
    monitor.awaitTermination()


def forecast_temperature(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Forecast each station's hourly temperature for the day starting at the cutoff."""
    return predictions.forecast_next_day(warehouse, cutoff)


def fill_humidity(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Impute humidity for readings at or after the cutoff where the sensor failed."""
    return predictions.fill_missing_humidity(warehouse, cutoff)


def estimate_yields(warehouse: Warehouse, season: int) -> DataFrame:
    """Estimate each parcel's yield for a season."""
    return predictions.estimate_yields(warehouse, warehouse.read(FIELD_RECORDS), season)

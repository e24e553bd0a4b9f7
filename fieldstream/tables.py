"""The data model: table schemas, primary keys, storage layouts and foreign key constraints."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table definition.

    Files are sorted by `cluster_by` to enable data skipping for filters on those columns. `split_by` partitions the
    table by that column, with one directory per value. `day_of` partitions it by the UTC date of that timestamp
    column, which is exposed on read as a `day` column.
    `required` lists the non-key columns that must not be null.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    day_of: str | None = None
    split_by: str | None = None

    @property
    def section(self) -> str | None:
        """The name of the partition column, or None if the table is unpartitioned."""
        return "day" if self.day_of else self.split_by

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]


@dataclass(frozen=True)
class ForeignKey:
    """A reference from `child` to the key columns of `parent`. With `cascade`, parent deletes remove child rows."""

    child: Table
    parent: Table
    cascade: bool = False


# Maps the eight measure columns of a reading to their source field names in reports and station messages.
MEASURES = {
    "temperature": "temperatura",
    "radiation": "radiacion",
    "relative_humidity": "humedad_relativa",
    "precipitation": "precipitacion",
    "wind_speed": "velocidad_viento",
    "wetness": "mojadura",
    "wind_direction": "direccion_viento",
    "heat_index": "indice_calor",
}

# The numeric columns of a station report, in file order. `eto` (evapotranspiration) is not stored in readings.
REPORT_CELLS = (
    "temperatura",
    "radiacion",
    "humedad_relativa",
    "precipitacion",
    "velocidad_viento",
    "mojadura",
    "direccion_viento",
    "eto",
    "indice_calor",
)

# Weather stations

STATIONS = Table(
    "stations",
    "station_id bigint, entry_no bigint, station_name string, latitude double, longitude double, altitude int, "
    "stratum string",
    key=("station_id",),
    required=("entry_no", "latitude", "longitude", "altitude"),
)
READINGS = Table(
    "station_registers",
    "station_id bigint, date_time timestamp, "
    + ", ".join(f"{measure} double" for measure in MEASURES),
    key=("station_id", "date_time"),
    cluster_by=("day", "station_id", "date_time"),
    day_of="date_time",
)
REPORT_ROWS = Table(
    "report_rows",
    "file_name string, line_no bigint, estacion string, fecha string, "
    + ", ".join(f"{column} string" for column in REPORT_CELLS),
    key=("file_name", "line_no"),
)
POLLS = Table(
    "station_polls",
    "poll_id bigint, station_id bigint, polled_at timestamp, status int, body string",
    key=("poll_id",),
    required=("station_id", "polled_at"),
)
LOCAL_STATIONS = Table(
    "local_stations",
    "payload_id bigint, entry_pos int, local_id bigint, station_name string, longitude double, latitude double",
    key=("payload_id", "entry_pos"),
)
FILLED_READINGS = replace(
    READINGS,
    name="filled_readings",
    schema=READINGS.schema + ", humidity_estimated boolean",
)
DAILY_SUMMARY = Table(
    "daily_summary",
    "station_id bigint, day date, readings bigint, temp_count bigint, temp_sum double, min_temp double, "
    "max_temp double, max_wind_speed double, total_precip double",
    key=("station_id", "day"),
    cluster_by=("day", "station_id"),
    split_by="day",
)

# Tables maintained by streaming jobs

PUBLISH_WATERMARKS = Table(
    "published_up_to", "station_id bigint, last_updated timestamp", key=("station_id",)
)
STATION_STATUS = Table(
    "station_status",
    "station_id bigint, last_updated timestamp, last_checked timestamp",
    key=("station_id",),
)
CLOSED_HOURS = Table(
    "closed_hours",
    "station_id bigint, hour_start timestamp, readings bigint, avg_temp double",
    key=("station_id", "hour_start"),
)
LIVE_DAILY_SUMMARY = replace(DAILY_SUMMARY, name="live_daily_summary")
LIVE_WEEKLY_RAIN = Table(
    "live_weekly_rain",
    "station_id bigint, week_start date, stratum string, total_precip double, wet_readings bigint",
    key=("station_id", "week_start"),
    cluster_by=("week_start", "station_id"),
    split_by="week_start",
)
LAST_SEEN = Table(
    "last_seen", "station_id bigint, last_seen timestamp", key=("station_id",)
)
OUTAGES = Table(
    "outages",
    "station_id bigint, silent_since timestamp, back_at timestamp",
    key=("station_id", "silent_since"),
    cluster_by=("day", "station_id"),
    day_of="silent_since",
)
RAIN_EVENTS = Table(
    "rain_events",
    "station_id bigint, event_start timestamp, event_end timestamp, wet_readings bigint, total_precip double, "
    "peak_precip double",
    key=("station_id", "event_start"),
    cluster_by=("day", "station_id"),
    day_of="event_start",
)
LAST_RAIN_EVENTS = Table("last_rain_events", RAIN_EVENTS.schema, key=("station_id",))

# Imagery

AREAS = Table("areas", "area_id bigint, area_name string", key=("area_id",))
PRODUCTS = Table(
    "area_products",
    "area_id bigint, product_id bigint, product_name string",
    key=("area_id", "product_id"),
)
CATALOGUE = Table(
    "satellite_images",
    "area_id bigint, product_id bigint, date_time timestamp, image_etag string",
    key=("area_id", "product_id", "date_time"),
    required=("image_etag",),
    cluster_by=("day", "area_id", "product_id", "date_time"),
    day_of="date_time",
)
OBJECTS = Table(
    "image_objects",
    "object_key string, tier string, modified_at timestamp, file_bytes binary",
    key=("object_key", "tier"),
    required=("modified_at", "file_bytes"),
    cluster_by=("tier", "object_key"),
    split_by="tier",
)
# Incremental load state: the processed downloads and their contents, so that each archive is validated only once.
CHECKED_DOWNLOADS = Table("checked_downloads", "payload_id bigint", key=("payload_id",))
DELIVERED_IMAGES = Table(
    "delivered_images",
    "payload_id bigint, member_pos int, landed_at timestamp, area_id bigint, product_name string, image_date date, "
    "content_md5 string",
    key=("payload_id", "member_pos"),
    cluster_by=("image_date",),
)
VALID_AREA_NAMES = Table(
    "valid_area_names", "area_name string, area_id bigint", key=("area_name",)
)
COMPOSITES = Table(
    "monthly_composites",
    "area_name string, product_name string, month date, first_date date, images bigint, width int, height int, "
    "clear_pixels bigint, mean_value double, pixels_md5 string, file_bytes binary",
    key=("area_name", "product_name", "first_date"),
    split_by="month",
)
CLIPPED_RASTERS = Table(
    "clipped_rasters",
    "object_key string, tier string, file_bytes binary",
    key=OBJECTS.key,
)
PAYLOADS = Table(
    "landed_payloads",
    "payload_id bigint, kind string, landed_at timestamp, area_id bigint, product_name string, start_date date, "
    "end_date date, status int, body string, zip_bytes binary",
    key=("payload_id",),
    required=("kind", "landed_at"),
)
LEGENDS = Table(
    "product_legends",
    "legend_id bigint, product_name string, area_id bigint, upper_edges array<double>, labels array<string>, "
    "colours array<string>",
    key=("legend_id",),
)
RENDER_REQUESTS = Table(
    "render_requests",
    "request_id bigint, area_id bigint, product_name string, start_date date, end_date date, parcel_ids array<bigint>",
    key=("request_id",),
)
PHOTOS = Table(
    "leaf_photos",
    "photo_id bigint, uploaded_at timestamp, file_name string, diagnosis string, file_bytes binary",
    key=("photo_id",),
    required=("uploaded_at",),
)
LEAF_PREDICTIONS = Table(
    "leaf_predictions",
    "photo_id bigint, file_name string, readable boolean, prediction string, confidence double, error string",
    key=("file_name",),
)
LEAF_FINDINGS = Table(
    "leaf_findings",
    "photo_id bigint, uploaded_at timestamp, file_name string, diagnosis string, readable boolean, "
    "prediction string, confidence double, error string",
    key=("photo_id",),
    cluster_by=("day", "photo_id"),
    day_of="uploaded_at",
)
DAILY_FINDINGS = Table(
    "daily_leaf_findings",
    "upload_day date, finding string, photos bigint, confirmed bigint, mean_confidence double",
    key=("upload_day", "finding"),
    cluster_by=("upload_day",),
    split_by="upload_day",
)

# Farms

PARCELS = Table(
    "parcels",
    "parcel_id bigint, area_id bigint, code string, unit string, variety string, sown_on date, hectares double, "
    "active boolean, station_id bigint, outline string",
    key=("parcel_id",),
    required=("area_id", "code", "active"),
)
FIELD_RECORDS = Table(
    "field_records",
    "record_id bigint, received_at timestamp, area_id bigint, parcel_id bigint, unit string, kind string, "
    "season int, record_date date, amount double, note string",
    key=("record_id",),
    required=("received_at", "area_id", "kind"),
)
RECORDS_BY_KIND = {
    kind: Table(f"{kind}_records", FIELD_RECORDS.schema, key=("record_id",))
    for kind in ("harvest", "irrigation", "operation", "lab")
}
PARCEL_RECORDS = Table(
    "parcel_records", FIELD_RECORDS.schema, key=("record_id", "parcel_id")
)

# Evaluation metrics for each model run

MODEL_SCORES = Table(
    "model_scores",
    "model string, scored_at timestamp, metric string, score double",
    key=("model", "scored_at", "metric"),
)

# Quarantine tables for rejected input

REJECTED_REPORT_ROWS = Table(
    "rejected_report_rows",
    REPORT_ROWS.schema + ", bad_time boolean, unknown_station boolean, reason string",
    key=REPORT_ROWS.key,
)
# `position` identifies the entry, line or archive member within the payload; 0 refers to the entire payload.
REJECTED_PAYLOAD_PARTS = Table(
    "rejected_payload_parts",
    "kind string, payload_id bigint, position int, reason string, content string",
    key=("kind", "payload_id", "position"),
)
REJECTED_RECORDS = Table(
    "rejected_records", FIELD_RECORDS.schema + ", reason string", key=("record_id",)
)
UNREADABLE_RASTERS = Table(
    "unreadable_rasters",
    "object_key string, tier string, error string",
    key=OBJECTS.key,
)
DEAD_LETTERS = Table(
    "dead_letters",
    "poll_id bigint, station_id bigint, polled_at timestamp, reason string, body string",
    key=("poll_id",),
    day_of="polled_at",
)

# Input tables, each stored in the data directory as `<name>.parquet`.
INPUT_TABLES = (
    STATIONS,
    READINGS,
    REPORT_ROWS,
    POLLS,
    AREAS,
    PRODUCTS,
    CATALOGUE,
    OBJECTS,
    PAYLOADS,
    PHOTOS,
    PARCELS,
    FIELD_RECORDS,
)

FOREIGN_KEYS = (
    ForeignKey(READINGS, STATIONS, cascade=True),
    ForeignKey(POLLS, STATIONS),
    ForeignKey(PARCELS, STATIONS),
    ForeignKey(PRODUCTS, AREAS, cascade=True),
    ForeignKey(CATALOGUE, AREAS, cascade=True),
    ForeignKey(PARCELS, AREAS),
    ForeignKey(CATALOGUE, PRODUCTS, cascade=True),
    ForeignKey(FIELD_RECORDS, PARCELS),
)
DERIVED_FOREIGN_KEYS = (ForeignKey(DAILY_SUMMARY, STATIONS, cascade=True),)

# Maximum length of string columns, in characters.
TEXT_LIMITS = {
    STATIONS: {"station_name": 256, "stratum": 256},
    AREAS: {"area_name": 256},
    PRODUCTS: {"product_name": 256},
    PARCELS: {"code": 100, "unit": 128, "variety": 50},
}


def get_table_by_name(name: str) -> Table:
    """Return the table definition with the given name, or raise ValueError if there is none."""
    tables_by_name = {
        table.name: table
        for table in [*globals().values(), *RECORDS_BY_KIND.values()]
        if isinstance(table, Table)
    }
    if name not in tables_by_name:
        raise ValueError(
            f"there is no table {name!r}; choose from {', '.join(sorted(tables_by_name))}"
        )
    return tables_by_name[name]

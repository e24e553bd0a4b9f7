"""Cleaning and auditing of station reports: raw spreadsheet lines whose cells are unparsed strings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    max_by,
    struct,
    trim,
    when,
    xxhash64,
)

from fieldstream.functions.numbers import parse_decimal
from fieldstream.functions.times import parse_report_day, parse_report_time, utc_day
from fieldstream.operators.keys import first_per_key, flag_matches, last_per_key
from fieldstream.operators.periods import filter_to_incoming_days
from fieldstream.parsing import with_columns_evaluated_once
from fieldstream.scratch import staged
from fieldstream.tables import MEASURES, READINGS, REPORT_CELLS, REPORT_ROWS

REPORT_TIME_ZONE = "America/Guatemala"

# Report lines are ordered by file name, then line number.
LINE_ORDER = ("file_name", "line_no")


def parse_numeric_cell(cell: str) -> Column:
    """Parse a cell as a number, returning null for blanks and for text such as `NaN`, `---` or `7,5`."""
    return parse_decimal(trim(cell))


def resolve_lines(
    lines: DataFrame, stations: DataFrame, time_zone: str = REPORT_TIME_ZONE
) -> DataFrame:
    """Add `station_id` and `date_time` to report lines, each null where it can't be resolved.

    Station names must match exactly. A shared name resolves to the last station listed, which supersedes the others.
    """
    station_lookup = stations.groupBy(col("station_name").alias("estacion")).agg(
        max_by("station_id", "entry_no").alias("station_id")
    )
    timestamped = with_columns_evaluated_once(
        lines, {"date_time": parse_report_time("fecha", time_zone)}
    )
    return timestamped.join(staged(station_lookup), "estacion", "left")


def _filter_valid_lines(resolved: DataFrame) -> DataFrame:
    return resolved.filter("station_id IS NOT NULL AND date_time IS NOT NULL")


def get_rejected_lines(resolved: DataFrame) -> DataFrame:
    """Return the lines that can't be loaded, with their raw cells and the line- or file-level rejection `reason`."""
    bad_time = col("date_time").isNull()
    unknown_station = col("station_id").isNull()
    reason = concat_ws(
        ", ", when(bad_time, "bad_time"), when(unknown_station, "unknown_station")
    )
    return resolved.filter(bad_time | unknown_station).select(
        *REPORT_ROWS.columns,
        bad_time.alias("bad_time"),
        unknown_station.alias("unknown_station"),
        (coalesce("error", reason) if "error" in resolved.columns else reason).alias(
            "reason"
        ),
    )


def lines_to_readings(resolved: DataFrame) -> DataFrame:
    """Convert valid lines to readings with their source file and line. Overlapping reports produce duplicates."""
    measures = [
        parse_numeric_cell(cell).alias(measure) for measure, cell in MEASURES.items()
    ]
    return _filter_valid_lines(resolved).select(*READINGS.key, *measures, *LINE_ORDER)


def get_first_reported(resolved: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the first reported version of each."""
    return first_per_key(lines_to_readings(resolved), READINGS.key, LINE_ORDER)


def get_last_reported(resolved: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the last reported version of each."""
    return last_per_key(lines_to_readings(resolved), READINGS.key, LINE_ORDER)


def compute_corrections(revised: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the new or changed readings in `revised`, with their merged measures and the upsert `action`.

    A measure that is null in the revision keeps its stored value.
    """
    existing = filter_to_incoming_days(stored, revised).select(
        *READINGS.key, struct(*MEASURES).alias("before")
    )
    merged_measures = {
        measure: coalesce(measure, f"before.{measure}") for measure in MEASURES
    }
    has_changed = reduce(
        or_,
        (
            ~value.eqNullSafe(col(f"before.{measure}"))
            for measure, value in merged_measures.items()
        ),
    )
    action = when(col("before").isNull(), "inserted").when(has_changed, "updated")
    return (
        revised.join(existing, list(READINGS.key), "left")
        .select(
            *READINGS.key,
            *(value.alias(measure) for measure, value in merged_measures.items()),
            action.alias("action"),
        )
        .filter(col("action").isNotNull())
    )


def audit_report_files(resolved: DataFrame, stored: DataFrame) -> DataFrame:
    """Count, per file, the lines that a load would insert and the lines it would skip for each reason."""
    rejection_reason = when(col("date_time").isNull(), "bad_time").when(
        col("station_id").isNull(), "unknown_station"
    )
    # Null out the key of invalid lines so that they aggregate to at most two rows per file.
    key = [when(col("fault").isNull(), col(name)).alias(name) for name in READINGS.key]
    line_counts = (
        resolved.withColumn("fault", rejection_reason)
        .groupBy(*key, "file_name", "fault")
        .agg(count("*").alias("lines"))
    )
    # Partition those rows by file as well, to avoid skew on the null key.
    reading_window = Window.partitionBy(
        *READINGS.key, when(col("fault").isNotNull(), col("file_name"))
    )
    flagged = flag_matches(
        line_counts, filter_to_incoming_days(stored, resolved), READINGS.key, "stored"
    ).withColumn("first_file", F.min("file_name").over(reading_window))

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    is_new = col("fault").isNull() & ~col("stored")
    inserted_count = count_if(is_new & (col("file_name") == col("first_file")))
    return flagged.groupBy("file_name").agg(
        F.sum("lines").alias("total_rows"),
        count_lines_where(col("fault") == "bad_time").alias("bad_time"),
        count_lines_where(col("fault") == "unknown_station").alias("unknown_station"),
        count_lines_where(col("stored")).alias("already_stored"),
        (count_lines_where(is_new) - inserted_count).alias("repeated"),
        inserted_count.alias("inserted"),
    )


def find_duplicate_keys(resolved: DataFrame) -> DataFrame:
    """Return reading keys reported more than once, with counts of their copies, files and distinct variants."""
    readings = lines_to_readings(resolved).select(
        *READINGS.key, "file_name", struct(*MEASURES).alias("measures")
    )
    return (
        readings.groupBy(*READINGS.key)
        .agg(
            count("*").alias("copies"),
            count_distinct("file_name").alias("files"),
            count_distinct("measures").alias("variants"),
        )
        .filter("copies > 1")
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile each numeric report column: counts of blank, unparsable and numeric cells, plus min, max and mean."""
    parsed = lines.withColumns(
        {f"{cell}_number": parse_numeric_cell(cell) for cell in REPORT_CELLS}
    )

    def build_profile(cell: str) -> Column:
        number_col = f"{cell}_number"
        non_blank_count = count_if(trim(cell) != "")
        return struct(
            lit(cell).alias("column_name"),
            (count("*") - non_blank_count).alias("missing"),
            (non_blank_count - count(number_col)).alias("unparsable"),
            count(number_col).alias("numbers"),
            F.min(number_col).alias("min_value"),
            F.max(number_col).alias("max_value"),
            avg(number_col).alias("mean_value"),
        )

    return parsed.agg(
        array(*map(build_profile, REPORT_CELLS)).alias("profiles")
    ).select(inline_outer("profiles"))


def estimate_volume(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct readings per local day and cumulatively, without looking up stations.

    Each day is aggregated to one HyperLogLog sketch, with a standard error under 1% by default, and the running
    total is the cumulative union of the sketches. The unpartitioned window therefore processes one row per day.
    """
    timestamped = with_columns_evaluated_once(
        lines.dropna(subset="estacion"),
        {"wall_clock": parse_report_time("fecha", "UTC")},
    )
    daily_sketches = (
        timestamped.groupBy(utc_day("wall_clock").alias("local_day"))
        .agg(
            count("wall_clock").alias("row_count"),
            hll_sketch_agg(xxhash64("estacion", "wall_clock"), precision_bits).alias(
                "sketch"
            ),
        )
        .filter("row_count > 0")
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("local_day"))
    return daily_sketches.select(
        "local_day",
        "row_count",
        hll_sketch_estimate("sketch").alias("approx_readings"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_readings_to_date"),
    )


def daily_climate(resolved: DataFrame) -> DataFrame:
    """Build the imagery vendor's climate table: one row per station and local day, from each reading's first report."""
    cells = [
        parse_numeric_cell(cell).alias(cell)
        for cell in ("temperatura", "precipitacion", "radiacion", "eto")
    ]
    lines = _filter_valid_lines(resolved).select(
        *READINGS.key, *LINE_ORDER, parse_report_day("fecha").alias("local_day"), *cells
    )
    return (
        first_per_key(lines, READINGS.key, LINE_ORDER)
        .groupBy("station_id", "local_day")
        .agg(
            F.min("temperatura").alias("tmin"),
            avg("temperatura").alias("tmed"),
            F.max("temperatura").alias("tmax"),
            F.sum("precipitacion").alias("precip"),
            avg("radiacion").alias("radiation"),
            F.sum("eto").alias("evapotrans"),
        )
    )

"""Parse and aggregate vendor image statistics: index values per parcel and land percentage per value range."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    from_csv,
    inline,
    inline_outer,
    length,
    lit,
    posexplode,
    replace,
    split,
    struct,
    when,
)

from fieldstream.functions.legends import VEGETATION, Legend
from fieldstream.functions.numbers import parse_decimal, parse_integer
from fieldstream.functions.times import parse_iso_date
from fieldstream.operators.keys import first_per_key, last_per_key
from fieldstream.operators.periods import between
from fieldstream.sources.payloads import HTTP_OK, explode_entries, parse_entry_lists

VALUES_CSV_SCHEMA = "parcela string, fecha string, producto string, valor string"
VALUE_KEY = ("area_id", "parcel_id", "value_date", "product_name")


def parse_value_lines(payloads: DataFrame) -> DataFrame:
    """Parse the data lines of the vendor's CSV responses into typed rows, setting `reason` on malformed lines.

    A non-numeric value does not invalidate its line, because that is how the vendor retracts a value.
    """
    responses = payloads.filter(
        (col("kind") == "values")
        & (col("status") == HTTP_OK)
        & col("area_id").isNotNull()
    )
    lines = responses.select(
        "payload_id",
        "area_id",
        posexplode(split("body", "\r?\n")).alias("before", "line"),
    )
    fields = from_csv("line", VALUES_CSV_SCHEMA, {"quote": "", "escape": ""})
    parsed = (
        lines.filter("before > 0 AND line != ''")
        .select("*", inline(array(fields)))
        .select(
            "payload_id",
            (col("before") + 1).alias("line_no"),
            "line",
            "area_id",
            parse_integer("parcela").alias("parcel_id"),
            parse_iso_date("fecha").alias("value_date"),
            col("producto").alias("product_name"),
            parse_decimal("valor").alias("index_value"),
        )
    )
    comma_count = length("line") - length(replace("line", lit(",")))
    reason = (
        when(comma_count != 3, "not four fields")
        .when(col("parcel_id").isNull(), "parcela is no integer")
        .when(col("value_date").isNull(), "fecha is no date")
        .when(col("product_name").isNull(), "producto is empty")
    )
    return parsed.withColumn("reason", reason)


def get_latest_values(
    lines: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the last delivered `index_value` per area, parcel, date and product, for dates from `start` to `end`."""
    valid_lines = between(lines.filter("reason IS NULL"), "value_date", start, end)
    order_cols = ["payload_id", "line_no"]
    return last_per_key(
        valid_lines.select(*VALUE_KEY, *order_cols, "index_value"),
        VALUE_KEY,
        order_cols,
    ).drop(*order_cols)


def compute_value_histogram(
    values: DataFrame,
    parcels: DataFrame,
    product_name: str = "ndvi",
    edges: Sequence[float] = VEGETATION.edges,
    labels: Sequence[str] = VEGETATION.labels,
    parcel_ids: Collection[int] | None = None,
) -> DataFrame:
    """Count the active parcels in each histogram bin per area and date, including empty bins.

    `edges` are the upper bin edges; see `Legend`. Values outside all bins are not counted.
    """
    legend = Legend(tuple(map(float, edges)), tuple(labels))
    selected_parcels = parcels.filter("active")
    if parcel_ids is not None:
        selected_parcels = selected_parcels.filter(
            col("parcel_id").isin(list(parcel_ids))
        )
    bins = [
        struct(
            lit(label).alias("label"),
            lit(lower).alias("lower_edge"),
            lit(upper).alias("upper_edge"),
            count_if(
                (col("index_value") >= lower) & (col("index_value") < upper)
            ).alias("parcel_count"),
        )
        for label, lower, upper in zip(legend.labels, legend.lower_edges, legend.edges)
    ]
    return (
        values.filter(col("product_name") == product_name)
        .join(selected_parcels, ["area_id", "parcel_id"], "left_semi")
        .groupBy("area_id", "value_date")
        .agg(array(*bins).alias("classes"))
        .select("area_id", "value_date", inline_outer("classes"))
    )


def parse_product_date_ranges(payloads: DataFrame) -> DataFrame:
    """Parse each product's latest response into one row per image date and value range, with its land percentage.

    Limits and percentages are zipped by position, and the shorter array is padded with nulls.
    """
    product_key = ["area_id", "product_name"]
    latest_responses = last_per_key(
        parse_entry_lists(payloads.dropna(subset=product_key), "dates"),
        product_key,
        ["payload_id"],
    )
    date_entries = (
        explode_entries(latest_responses)
        .withColumn("image_date", parse_iso_date("fecha"))
        .dropna(subset="image_date")
    )
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("rangos", "porcentajes")
    ]
    return (
        first_per_key(date_entries, [*product_key, "image_date"], ["entry_pos"])
        .select(
            *product_key,
            "image_date",
            "nubes",
            posexplode(arrays_zip(*array_cols)).alias("before", "pair"),
        )
        .select(
            *product_key,
            "image_date",
            (col("before") + 1).alias("range_pos"),
            parse_decimal("pair.rangos").alias("upper_limit"),
            parse_decimal("pair.porcentajes").alias("land_percent"),
            parse_decimal("nubes").alias("cloud_percent"),
        )
    )

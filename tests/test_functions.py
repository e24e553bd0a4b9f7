import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from fieldstream.functions import geo, numbers, object_keys, times
from fieldstream.functions.documents import parse_json_strict
from fieldstream.functions.legends import Legend
from tests.support.builders import at, collect_dicts


def evaluate_expression(spark, expression, cases):
    """Evaluate the expression with each input in `cases` as the `text` column and return results keyed by input."""
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    return {
        row["text"]: row["value"]
        for row in collect_dicts(input_df.withColumn("value", expression))
    }


def test_decimals_are_parsed_strictly(spark):
    cases = {"7": 7.0, "-.5": -0.5, "+5.": 5.0, "1E-2": 0.01}
    cases |= dict.fromkeys(
        [
            None,
            "",
            ".",
            "7,5",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x1p3",
            " 1",
            "1\n",
            "١",
        ]
    )
    assert evaluate_expression(spark, numbers.parse_decimal("text"), cases) == cases


def test_parse_integer_returns_null_for_decimals_and_overflow(spark):
    cases = {"+12": 12, "-3": -3, "1.0": None, "9" * 19: None}
    assert evaluate_expression(spark, numbers.parse_integer("text"), cases) == cases


def test_parse_report_time_accepts_two_local_time_formats(spark):
    cases = {
        "2024-10-01 00:00": at("2024-10-01 06:00"),
        "29/02/24 18:30": at("2024-03-01 00:30"),
    }
    cases |= dict.fromkeys(
        [
            None,
            "29/02/23 10:00",
            "2024-10-01 24:00",
            "2024-10-01 0:00",
            "01/10/2024 10:00",
            "45566.25",
        ]
    )
    assert (
        evaluate_expression(
            spark, times.parse_report_time("text", "America/Guatemala"), cases
        )
        == cases
    )


def test_parse_report_time_handles_daylight_saving(spark):
    cases = {
        "2024-01-15 12:00": at("2024-01-15 11:00"),
        "2024-07-15 12:00": at("2024-07-15 10:00"),
    }
    assert (
        evaluate_expression(
            spark, times.parse_report_time("text", "Europe/Madrid"), cases
        )
        == cases
    )


@pytest.mark.parametrize(
    ("seen_at", "cases"),
    [
        (
            "2025-01-01 00:05",
            {
                "31-12 23:45": at("2024-12-31 23:45"),
                "1-1 0:5": at("2025-01-01 00:05"),
                "01-01 00:06": at("2024-01-01 00:06"),
                "29-02 10:00": None,
                "31-12 24:00": None,
                "31-12 23:45 ": None,
            },
        ),
        (
            "2024-02-29 12:00",
            {"29-02 11:00": at("2024-02-29 11:00"), "29-02 13:00": None},
        ),
    ],
)
def test_parse_yearless_time_never_returns_future_timestamp(spark, seen_at, cases):
    assert (
        evaluate_expression(
            spark, times.parse_yearless_time("text", lit(at(seen_at))), cases
        )
        == cases
    )


def test_time_buckets_use_utc_and_weeks_start_on_monday(spark):
    timestamp = col("text").cast("timestamp")
    buckets = struct(
        times.utc_hour(timestamp).alias("hour"),
        times.week_start(times.utc_day(timestamp)).alias("week"),
    )
    cases = {
        "2024-10-06 23:59:59.999999Z": {
            "hour": at("2024-10-06 23:00"),
            "week": date(2024, 9, 30),
        },
        "2024-10-07 00:00:00Z": {
            "hour": at("2024-10-07 00:00"),
            "week": date(2024, 10, 7),
        },
        "1969-12-31 23:59:59.5Z": {
            "hour": at("1969-12-31 23:00"),
            "week": date(1969, 12, 29),
        },
    }
    assert evaluate_expression(spark, buckets, cases) == cases


def test_naive_timestamps_are_treated_as_utc():
    midnight = datetime(2024, 10, 1, tzinfo=UTC)
    assert {
        times.as_utc(value)
        for value in ("2024-10-01", date(2024, 10, 1), "2024-09-30 18:00-06:00")
    } == {midnight}


def test_hot_tier_starts_on_first_day_of_partition_year(spark):
    cases = {"2024-12-31": "cold", "2025-01-01": "hot", "2025-01-02": "hot", None: None}
    assert (
        evaluate_expression(
            spark, object_keys.tier_column(col("text").cast("date"), 2025), cases
        )
        == cases
    )


def test_valid_object_keys_round_trip(spark):
    cases = {"el llano/ndvi/2024-02-29.tif": "el llano/ndvi/2024-02-29.tif"}
    cases |= dict.fromkeys(
        [
            "a/b/c/2024-01-01.tif",
            "a//2024-01-01.tif",
            "a/b/2023-02-29.tif",
            "a/b/2024-01-01.TIF",
        ]
    )
    assert (
        evaluate_expression(
            spark,
            object_keys.object_key(*object_keys.parse_object_key("text").values()),
            cases,
        )
        == cases
    )


def test_great_circle_distances(spark):
    def distance_km(*coordinates):
        return geo.haversine_km(*map(lit, coordinates))

    row = (
        spark.range(1)
        .select(
            distance_km(179.5, 0, -179.5, 0),
            distance_km(10, 20, -170, -20),
            distance_km(5, 5, 5, 5),
        )
        .first()
    )
    assert tuple(row) == pytest.approx((6371 * math.pi / 180, 6371 * math.pi, 0))


def test_parse_json_strict_requires_one_complete_value_matching_schema(spark):
    # The malformed bodies are synthetic test data.
    invalid_bodies = [
        None,
        "",
        "null",
        '{"id":1}',
        "[1]",
        '[{"id":1}',
        '[{"id":1}] x',
        "[],[]",
        "[{'id':1}]",
        '[{"id":NaN}]',
    ]
    cases = {
        " [] ": [],
        '[{"id":1.5,"extra":0},{}]': [{"id": "1.5"}, {"id": None}],
    } | dict.fromkeys(invalid_bodies)
    assert (
        evaluate_expression(
            spark, parse_json_strict("text", "array<struct<id:string>>"), cases
        )
        == cases
    )


def test_first_legend_bin_has_same_width_as_second():
    assert Legend((50, 100, 200), ("low", "mid", "high")).lower_edges == (0, 50, 100)


@pytest.mark.parametrize(
    ("edges", "labels"), [((1,), ("a",)), ((2, 1), ("a", "b")), ((1, 2), ("a",))]
)
def test_malformed_legends_are_rejected(edges, labels):
    with pytest.raises(ValueError, match="legend"):
        Legend(edges, labels)

"""Test the optimisations the plans rely on at scale: scan pruning, partial aggregation and skew handling."""

import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc

from fieldstream.operators import object_store, polls, reports
from fieldstream.operators.keys import flag_duplicates
from fieldstream.operators.numbering import with_row_numbers
from fieldstream.scratch import new_scratch_path
from fieldstream.session import default_setting
from fieldstream.sources.data_folder import read_table
from fieldstream.tables import OBJECTS, POLLS, STATIONS
from tests.support.builders import collect_sorted_tuples
from tests.support.physical import get_physical_plan, get_shuffled_columns
from tests.support.plans import PLANS


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins and lower the AQE skew thresholds so small tables behave like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(default_setting(spark, key, value))
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )


@pytest.mark.parametrize(
    ("name", "measures"),
    [
        ("daily_temperature_and_rain", "temperature:double,precipitation:double"),
        ("hourly_temperature_last_day", "temperature:double"),
        ("hourly_heat_index", "heat_index:double"),
        ("weekly_precipitation", "precipitation:double"),
    ],
)
def test_period_reports_push_down_filters_and_prune_columns(
    spark, sample_dir, name, measures
):
    plan = get_physical_plan(PLANS[name](spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date_time", plan)
    assert (
        f"ReadSchema: struct<station_id:bigint,date_time:timestamp,{measures}>" in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "latest_reading_per_station",
        "rolling_rain_totals",
        "gap_filled_hourly_temperature",
        "hourly_temperature_anomalies",
        "store_growth_fit",
    ],
)
def test_readings_are_scanned_once_and_aggregated_before_shuffle(
    spark, sample_dir, name
):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(PLANS[name](spark, sample_dir)),
        re.MULTILINE,
    )
    assert operators.count("Scan") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_messages_are_parsed_once_without_python_udfs(spark, sample_dir):
    messages_df = polls.polls_to_messages(read_table(spark, sample_dir, POLLS))
    valid_df = polls.validate_messages(
        messages_df, read_table(spark, sample_dir, STATIONS)
    ).filter("reason IS NULL")
    plan = get_physical_plan(valid_df)
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_retiering_plan_does_not_read_image_bytes(spark, sample_dir):
    assert "file_bytes" not in get_physical_plan(
        PLANS["retier_image_store"](spark, sample_dir)
    )


def test_fetching_few_images_from_large_store_does_not_shuffle_image_bytes(
    spark, large_sample_dir
):
    requested_df = spark.sql(
        "SELECT 1 AS area_id, 1 AS product_id, now() AS date_time, 'a/b/c' AS object_key"
    )
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"):
        fetched_df = object_store.fetch_images(
            requested_df, read_table(spark, large_sample_dir, OBJECTS)
        )
        assert "object_key" in get_shuffled_columns(
            fetched_df
        ) and "file_bytes" not in get_shuffled_columns(fetched_df)


def test_weather_before_images_pushes_down_time_range(spark, sample_dir):
    plan = get_physical_plan(PLANS["weather_before_images"](spark, sample_dir))
    [pushed_filters] = re.findall(
        r"station_registers.parquet]\nPushedFilters: (.*)", plan
    )
    assert (
        "GreaterThanOrEqual(date_time" in pushed_filters
        and "LessThanOrEqual(date_time" in pushed_filters
    )


def test_resolve_lines_uses_skew_join_for_hot_station(
    spark, without_broadcasts, lopsided
):
    report_rows_df = lopsided.selectExpr(
        "string(key) AS estacion", "md5(string(id)) AS fecha"
    )
    stations_df = spark.range(1000).selectExpr(
        "id AS station_id", "id AS entry_no", "string(id) AS station_name"
    )
    resolved_df = reports.resolve_lines(report_rows_df, stations_df)
    assert len(resolved_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(resolved_df)


def test_flag_duplicates_uses_skew_join_for_hot_key(without_broadcasts, lopsided):
    flagged_df = flag_duplicates(lopsided, ["key"], ["id"], "repeated")
    assert sum(not row.repeated for row in flagged_df.collect()) == 501
    assert "skew=true" in get_physical_plan(flagged_df)


def test_with_row_numbers_matches_window_function_on_skewed_data(
    without_broadcasts, lopsided
):
    numbered_df = with_row_numbers(lopsided, ["key"], [desc("id")])
    expected_df = lopsided.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY id DESC) AS n",
        "count(*) OVER (PARTITION BY key) AS size",
    )
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(expected_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )

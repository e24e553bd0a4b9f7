"""Compare each plan with an independent reference implementation on sample and edge-case data."""

import os

import pytest

from fieldstream.jobs.maintenance import compact
from fieldstream.plans.expected import load_expected_sql
from fieldstream.tables import READINGS
from tests.conftest import get_sample_data_dir
from tests.support import brute_force
from tests.support.builders import write_data_dir
from tests.support.comparison import diff_results, diff_against_rows, run_sql
from tests.support.plans import PLANS

EXPECTED_SQL = load_expected_sql()
BRUTE_FORCE_PLAN_NAMES = sorted(name for name in PLANS if hasattr(brute_force, name))


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_plan_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(EXPECTED_SQL[name], data_dir)
    assert expected.num_rows > 0
    assert diff_results(PLANS[name](spark, data_dir).toArrow(), expected) == ""


@pytest.mark.parametrize("name", BRUTE_FORCE_PLAN_NAMES)
def test_plan_matches_brute_force(spark, data_dir, name):
    expected = list(getattr(brute_force, name)(data_dir))
    assert expected
    assert diff_against_rows(PLANS[name](spark, data_dir).toArrow(), expected) == ""


@pytest.mark.parametrize("name", [*EXPECTED_SQL, *BRUTE_FORCE_PLAN_NAMES])
def test_plan_handles_nulls_and_duplicates(spark, name):
    if not os.path.isdir(dirty_data_dir := get_sample_data_dir("odd")):
        pytest.skip("the sample tables have no `odd` folder")
    result = PLANS[name](spark, dirty_data_dir).toArrow()
    if name in EXPECTED_SQL:
        assert diff_results(result, run_sql(EXPECTED_SQL[name], dirty_data_dir)) == ""
    else:
        assert (
            diff_against_rows(result, list(getattr(brute_force, name)(dirty_data_dir)))
            == ""
        )


@pytest.mark.parametrize(
    ("name", "rows"),
    {
        "build_register_store": 0,
        "build_tiered_image_store": 0,
        "clipped_temperature_baseline": 0,
        "estimate_missing_humidity": 0,
        "fetch_one_image": 3,
        "forecast_hourly_temperature": 0,
        "load_images_last_ten_days": 0,
        "monitor_leaf_uploads": 0,
        "monthly_clear_composites": 0,
        "nearest_station_per_parcel": 0,
        "orphan_reference_audit": 8,
        "predict_harvest_yield": 0,
        "report_column_profile": 9,
        "station_backup_networks": 0,
        "station_climate_groups": 0,
        "train_leaf_classifier": 0,
        "volume_growth_study": 30,
        "weather_before_images": 0,
    }.items(),
)
def test_plan_handles_empty_tables(spark, tmp_path, name, rows):
    assert PLANS[name](spark, write_data_dir(tmp_path, {})).toArrow().num_rows == rows


def test_plans_can_read_from_warehouse(spark, awkward_dir, copy):
    compact(copy, READINGS)
    for name in (
        "station_registers_in_range",
        "daily_extremes",
        "daily_station_completeness",
        "report_file_audit",
    ):
        assert (
            diff_results(
                PLANS[name](spark, copy.root).toArrow(),
                run_sql(EXPECTED_SQL[name], awkward_dir),
            )
            == ""
        )

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from fieldstream import tables
from fieldstream.operators import baselines, integrity, sensor_quality
from fieldstream.plans import reports, season, weather
from fieldstream.plans.expected import load_expected_sql
from fieldstream.sources.data_folder import read_table
from fieldstream.tables import READINGS
from tests.support.brute_force import run_query, sigma_clip
from tests.support.builders import (
    at,
    collect_dicts,
    create_dataframe,
    collect_sorted_tuples,
)
from tests.support.comparison import diff_results, diff_against_rows, run_sql


@pytest.mark.parametrize(
    ("plan", "columns", "newest_first"),
    [
        (season.station_registers_in_range, ["date_time"], False),
        (season.daily_temperature_and_rain, ["day"], True),
        (season.daily_extremes, ["day"], True),
        (season.hourly_temperature_last_day, ["bucket"], True),
        (season.weekly_precipitation, ["week_start"], True),
        (season.hourly_station_comparison, ["hour_start", "station_id"], False),
        (season.hourly_heat_index, ["hour_start"], False),
    ],
)
def test_rows_are_sorted_in_expected_order(
    spark, awkward_dir, plan, columns, newest_first
):
    sort_keys = [
        [row[name] for name in columns]
        for row in collect_dicts(plan(spark, awkward_dir))
    ]
    assert sort_keys and sort_keys == sorted(sort_keys, reverse=newest_first)


def test_filters_by_station_id(spark, awkward_dir):
    extremes_df = weather.daily_extremes(
        spark, awkward_dir, "2024-09-30", "2024-09-30 23:59:59", station_id=8
    )
    assert collect_sorted_tuples(extremes_df, "station_id", "day", "max_temp") == [
        (8, date(2024, 9, 30), 21.7)
    ]
    assert collect_sorted_tuples(
        weather.station_directory(spark, awkward_dir, station_id=11), "readings"
    ) == [(0,)]


def test_rejects_start_after_end(spark, awkward_dir):
    with pytest.raises(ValueError, match="after the end"):
        weather.station_registers_in_range(
            spark, awkward_dir, 1, "2024-10-02", "2024-10-01"
        )


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**9])
def test_stuck_sensor_runs_are_independent_of_slice_size(
    spark, awkward_dir, slice_seconds
):
    runs_df = sensor_quality.stuck_sensor_runs(
        read_table(spark, awkward_dir, READINGS), slice_seconds=slice_seconds
    )
    assert (
        diff_results(
            runs_df.toArrow(),
            run_sql(load_expected_sql()["stuck_sensor_runs"], awkward_dir),
        )
        == ""
    )


def test_sigma_clipping_stops_at_max_passes_and_preserves_precision(spark):
    temperatures_by_station = {
        1: [20.0, 20.1] * 20 + [1e3, 1e6, 1e9, 1e12, 1e15],
        2: [1e6 + 0.25, 1e6 + 0.5] * 20 + [-1e30],
        3: [21.7] * 30 + [85.0],
        4: [3.0],
    }
    rows = [
        {
            "station_id": station_id,
            "date_time": at("2024-10-01 00:00") + timedelta(hours=hour),
            "temperature": value,
        }
        for station_id, values in temperatures_by_station.items()
        for hour, value in enumerate([*values, math.nan])
    ]
    result_df = baselines.clipped_temperature_baseline(
        create_dataframe(spark, READINGS, rows), max_passes=3
    )
    expected = [
        (station_id, *sigma_clip(values, max_passes=3))
        for station_id, values in temperatures_by_station.items()
    ]
    assert diff_against_rows(result_df.toArrow(), expected) == ""


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    monthly_groups = run_query(
        data_dir,
        """
        SELECT station_id, date_trunc('month', date_time)::DATE AS month, measure, list(value ORDER BY value) AS values
        FROM (UNPIVOT station_registers ON temperature, relative_humidity, radiation, wind_speed
              INTO NAME measure VALUE value)
        WHERE isfinite(value) GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
        """,
    )
    for row, group in zip(
        collect_sorted_tuples(weather.approx_measure_quantiles(spark, data_dir)),
        monthly_groups,
        strict=True,
    ):
        *group_key, values = group.values()
        assert row[:4] == (*group_key, len(values))
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[4:]):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


def test_report_volume_is_estimated_within_five_percent(spark, data_dir):
    exact_counts = run_query(
        data_dir,
        """
        WITH $report_lines
        SELECT wall_clock::DATE AS day, count(*) AS lines, count(DISTINCT (estacion, wall_clock)) AS readings,
               (sum(count(DISTINCT (estacion, wall_clock))) OVER (ORDER BY day))::BIGINT AS to_date
        FROM wall_clock_lines WHERE estacion IS NOT NULL AND wall_clock IS NOT NULL GROUP BY 1 ORDER BY 1
        """,
    )
    for row, expected in zip(
        collect_sorted_tuples(reports.approx_report_volume(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert row[:2] == (expected["day"], expected["lines"])
        assert row[2:] == pytest.approx(
            (expected["readings"], expected["to_date"]), rel=0.05, abs=3
        )


def test_constraint_audit_counts_each_violation_type(spark):
    rows = [
        {"area_id": 1, "area_name": "ñ" * 256},
        {"area_id": 1},
        {"area_id": 1, "area_name": "n" * 257},
        {},
    ]
    audit_df = integrity.audit_constraints(
        lambda table: create_dataframe(spark, table, rows), [tables.AREAS]
    )
    assert collect_sorted_tuples(audit_df) == [
        ("areas", "max_length", "area_name", 4, 1),
        ("areas", "not_null", "area_id", 4, 1),
        ("areas", "unique", "area_id", 4, 2),
    ]

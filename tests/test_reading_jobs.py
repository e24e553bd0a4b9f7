import json
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldstream import tables
from fieldstream.jobs import readings, stations
from fieldstream.jobs.daily_summary import build_daily_summary
from fieldstream.operators.rollups import summarise_days
from fieldstream.plans.expected import expand_sql_fragments
from fieldstream.sources.data_folder import read_table
from fieldstream.sources.reports import write_report_csv
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import (
    DAILY_SUMMARY,
    READINGS,
    REJECTED_PAYLOAD_PARTS,
    REJECTED_REPORT_ROWS,
    STATIONS,
)
from tests.support.brute_force import run_query
from tests.support.builders import (
    at,
    collect_dicts,
    populate_warehouse,
    create_dataframe,
    collect_sorted_tuples,
)
from tests.support.comparison import diff_results, run_sql


def test_load_report_folder_is_idempotent(warehouse, inbox):
    populate_warehouse(
        warehouse,
        {
            STATIONS: [
                {
                    "station_id": station_id,
                    "entry_no": station_id,
                    "station_name": "Loma",
                }
                for station_id in (1, 2)
            ],
            READINGS: [
                {
                    "station_id": 2,
                    "date_time": at("2024-10-01 06:30"),
                    "temperature": 1.0,
                }
            ],
        },
    )
    (inbox / "a.csv").write_text(
        "Estacion,Fecha,temperatura\nLoma,2024-10-01 00:00,NaN\nloma,ayer,2\n"
    )
    (inbox / "b.csv").write_text(
        "Estacion,Fecha,temperatura\nLoma,01/10/24 00:00,3\nLoma,01/10/24 00:15,4\nLoma,01/10/24 00:30,5\n"
    )
    (inbox / "c.csv").touch()
    inserted_df = readings.load_report_folder(warehouse, str(inbox))
    assert collect_sorted_tuples(
        inserted_df, "station_id", "date_time", "temperature", "file_name", "line_no"
    ) == [
        (2, at("2024-10-01 06:00"), None, "a.csv", 2),
        (2, at("2024-10-01 06:15"), 4.0, "b.csv", 3),
    ]
    assert readings.load_report_folder(warehouse, str(inbox)).isEmpty()
    assert collect_sorted_tuples(warehouse.read(READINGS), "temperature") == [
        (None,),
        (1.0,),
        (4.0,),
    ]
    assert collect_sorted_tuples(
        warehouse.read(REJECTED_REPORT_ROWS),
        "file_name",
        "line_no",
        "temperatura",
        "reason",
    ) == [
        ("a.csv", 3, "2", "bad_time, unknown_station"),
        ("c.csv", 0, None, "the file is empty"),
    ]


def test_loading_exported_reports_matches_reference_sql(spark, data_dir, tmp_path):
    report_rows_df = read_table(spark, data_dir, tables.REPORT_ROWS)
    write_report_csv(report_rows_df, tmp_path / "reports")
    loaded_df = readings.load_report_folder(
        Warehouse.copy_of(spark, data_dir), str(tmp_path / "reports")
    )
    expected_sql = f"""WITH $report_lines SELECT {", ".join(loaded_df.columns)}
        FROM reported ANTI JOIN station_registers USING (station_id, date_time) WHERE copy_no = 1"""
    assert (
        diff_results(
            loaded_df.toArrow(), run_sql(expand_sql_fragments(expected_sql), data_dir)
        )
        == ""
    )


def test_load_reports_tolerates_mistyped_years(spark, warehouse):
    populate_warehouse(
        warehouse,
        {STATIONS: [{"station_id": 1, "entry_no": 1, "station_name": "Loma"}]},
    )
    timestamps = ["0224-10-01 10:00", "1582-10-10 10:00", "9999-12-31 23:00"]
    rows = [
        {"file_name": "a", "line_no": line_no, "estacion": "Loma", "fecha": ts}
        for line_no, ts in enumerate(timestamps)
    ]
    report_rows_df = create_dataframe(spark, tables.REPORT_ROWS, rows)
    assert [
        readings.load_reports(warehouse, report_rows_df).count() for _ in range(2)
    ] == [3, 0]


def test_merge_corrections_upserts_only_affected_readings_idempotently(
    spark, awkward_dir, copy
):
    report_rows_df = read_table(spark, awkward_dir, tables.REPORT_ROWS)
    original_df = read_table(spark, awkward_dir, READINGS)
    changes_df = readings.merge_corrections(copy, report_rows_df)
    assert collect_sorted_tuples(changes_df.select("action").distinct()) == [
        ("inserted",),
        ("updated",),
    ]
    assert readings.merge_corrections(copy, report_rows_df).isEmpty()
    expected_df = original_df.join(changes_df, list(READINGS.key), "left_anti").union(
        changes_df.drop("action")
    )
    assert (
        diff_results(copy.read(READINGS).drop("day").toArrow(), expected_df.toArrow())
        == ""
    )


def test_incremental_daily_summary_matches_full_rebuild(spark, awkward_dir, copy):
    report_rows_df = read_table(spark, awkward_dir, tables.REPORT_ROWS)
    build_daily_summary(copy)
    for run_job in (
        lambda: readings.load_reports(copy, report_rows_df),
        lambda: readings.load_reports(copy, report_rows_df),
        lambda: readings.merge_corrections(copy, report_rows_df),
        lambda: stations.delete_retired_stations(copy, "2024-12-01"),
    ):
        run_job()
        assert (
            diff_results(
                copy.read(DAILY_SUMMARY).toArrow(),
                summarise_days(copy.read(READINGS)).toArrow(),
            )
            == ""
        )


def test_rebuild_readings_writes_sorted_day_partitions_and_reports_file_stats(
    spark, awkward_dir, copy
):
    readings.rebuild_readings(copy)
    partition_stats_df = readings.rebuild_readings(copy)
    expected = run_sql(
        """
        SELECT date_time::DATE AS day, count(*) AS row_count, count(DISTINCT station_id) AS station_count,
               min(date_time) AS first_time, max(date_time) AS last_time
        FROM station_registers GROUP BY 1
        """,
        awkward_dir,
    )
    assert (
        diff_results(
            partition_stats_df.select(expected.column_names).toArrow(), expected
        )
        == ""
    )
    assert (
        diff_results(
            copy.read(READINGS).drop("day").toArrow(),
            run_sql("FROM station_registers", awkward_dir),
        )
        == ""
    )

    files = sorted(
        Path(uri.removeprefix("file://")) for uri in copy.read(READINGS).inputFiles()
    )
    for stats in collect_dicts(partition_stats_df):
        partition_files = [
            path for path in files if path.parent.name == f"day={stats['day']}"
        ]
        assert (stats["file_count"], stats["size_bytes"]) == (
            len(partition_files),
            sum(path.stat().st_size for path in partition_files),
        )
        keys = [
            (row["station_id"], row["date_time"])
            for path in partition_files
            for row in pq.read_table(path).to_pylist()
        ]
        assert keys == sorted(keys)


def test_volume_study_replays_sample_days(spark, warehouse):
    timestamps = [
        "09-30 23:59",
        "10-01 00:00",
        "10-01 12:00:00.5",
        "10-03 08:00",
        "10-05 23:59:59.9",
        "10-06 00:00",
    ]
    sample_rows = [
        {"station_id": station_id, "date_time": at(f"2024-{ts}")}
        for station_id in (1, 2)
        for ts in timestamps
    ]
    study_df = readings.volume_study(
        create_dataframe(spark, READINGS, sample_rows), warehouse, 1, date(2024, 10, 1)
    ).orderBy("iteration")
    study_pdf = study_df.toPandas()

    assert study_pdf.row_count.tolist() == np.cumsum([114, 0, 57, 0, 57] * 6).tolist()
    assert (
        warehouse.read(READINGS).select(*READINGS.key).distinct().count()
        == study_pdf.row_count.iloc[-1]
    )
    stored_bytes = sum(
        Path(uri.removeprefix("file://")).stat().st_size
        for uri in warehouse.read(READINGS).inputFiles()
    )
    assert study_pdf.size_gb.is_monotonic_increasing
    assert study_pdf.size_gb.iloc[-1] == pytest.approx(stored_bytes * 1e-9)
    for x_col, y_col, coefficient_cols in (
        ("iteration", "row_count", ["rows_slope", "rows_intercept"]),
        ("iteration", "size_gb", ["size_slope", "size_intercept"]),
        ("size_gb", "row_count", ["rows_per_gb", "rows_at_zero_gb"]),
    ):
        np.testing.assert_allclose(
            study_pdf[coefficient_cols],
            [np.polyfit(study_pdf[x_col], study_pdf[y_col], 1)] * 30,
            rtol=1e-6,
        )


def test_invalid_entry_aborts_only_its_own_station_list(warehouse, inbox):
    def build_station(station_id, **overrides):
        return {
            "station_id": station_id,
            "latitude": 14,
            "longitude": "-91.5",
            "altitude": -7.9,
        } | overrides

    populate_warehouse(
        warehouse, {STATIONS: [{"station_id": 1, "entry_no": 5, "altitude": 0}]}
    )
    (inbox / "9.json").write_text(
        json.dumps(
            [build_station(2), build_station(3, latitude=None), build_station(4)],
            indent=2,
        )
    )
    (inbox / "10.json").write_text(json.dumps([build_station(5), build_station(4)]))
    # Simulate a truncated file.
    (inbox / "11.json").write_text(json.dumps([build_station(6)])[:-2])
    for _ in range(2):
        stations.load_station_lists(warehouse, str(inbox))
        assert collect_sorted_tuples(
            warehouse.read(STATIONS), "station_id", "entry_no", "altitude"
        ) == [
            (1, 5, 0),
            (2, 6, -7),
            (5, 7, -7),
        ]
    assert set(
        collect_sorted_tuples(
            warehouse.read(REJECTED_PAYLOAD_PARTS), "payload_id", "position", "reason"
        )
    ) >= {
        (9, 2, "latitude is missing or malformed"),
        (10, 2, "station_id is repeated"),
        (11, 0, "unreadable"),
    }


def test_station_lists_are_identified_and_ordered_by_full_path(warehouse, inbox):
    for name, station_ids in {
        "2024.11.json": [6, 5],
        "2024.10.json": [5],
        "_MORE.JSON": [7],
    }.items():
        entries = [
            {
                "station_id": station_id,
                "name": name,
                "latitude": 0,
                "longitude": 0,
                "altitude": 0,
            }
            for station_id in station_ids
        ]
        (inbox / name).write_text(json.dumps(entries))
    (inbox / "empty.json").touch()
    stations.load_station_lists(warehouse, str(inbox))
    assert collect_sorted_tuples(
        warehouse.read(STATIONS), "entry_no", "station_id", "station_name"
    ) == [
        (1, 5, "2024.10.json"),
        (2, 6, "2024.11.json"),
        (3, 7, "_MORE.JSON"),
    ]
    assert collect_sorted_tuples(
        warehouse.read(REJECTED_PAYLOAD_PARTS), "reason", "content"
    ) == [
        ("station_id is repeated", "2024.11.json"),
        ("unreadable", "empty.json"),
    ]


def test_local_stations_are_stored_or_quarantined_exactly_once(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        entries_df = stations.load_local_stations(
            warehouse, read_table(spark, awkward_dir, tables.PAYLOADS)
        )
    assert collect_sorted_tuples(
        warehouse.read(tables.LOCAL_STATIONS)
    ) == collect_sorted_tuples(entries_df.where("outcome = 'loaded'").drop("outcome"))
    rejected_df = warehouse.read(REJECTED_PAYLOAD_PARTS).where("position > 0")
    assert collect_sorted_tuples(
        rejected_df, "payload_id", "position", "reason"
    ) == collect_sorted_tuples(
        entries_df.where("outcome != 'loaded'"), "payload_id", "entry_pos", "outcome"
    )


def test_delete_retired_stations_preserves_orphan_readings(awkward_dir, copy):
    stations.delete_retired_stations(copy, "2024-12-01")
    active_stations_sql = "SELECT DISTINCT station_id FROM station_registers WHERE date_time >= '2024-12-01'"
    expected = run_sql(
        f"FROM station_registers WHERE station_id IN ({active_stations_sql})",
        awkward_dir,
    )
    assert diff_results(copy.read(READINGS).drop("day").toArrow(), expected) == ""
    assert {row["station_id"] for row in collect_dicts(copy.read(STATIONS))} | {99} == {
        row["station_id"] for row in run_query(awkward_dir, active_stations_sql)
    }

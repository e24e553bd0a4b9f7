from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldstream.jobs.maintenance import cascade_delete, compact
from fieldstream.operators.periods import filter_time_range
from fieldstream.sources import warehouse as warehouse_module
from fieldstream.sources.warehouse import ConcurrentWriteError, Warehouse
from fieldstream.tables import AREAS, PRODUCTS, READINGS, STATIONS
from tests.support.builders import (
    create_arrow_table,
    at,
    populate_warehouse,
    create_dataframe,
    collect_sorted_tuples,
    write_data_dir,
)
from tests.support.physical import get_max_operator_output_rows, get_physical_plan


def areas(spark, **ids_by_name):
    return create_dataframe(
        spark,
        AREAS,
        [
            {"area_id": area_id, "area_name": name}
            for name, area_id in ids_by_name.items()
        ],
    )


def make_reading(timestamp, temperature):
    return {"station_id": 1, "date_time": at(timestamp), "temperature": temperature}


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.read(AREAS).columns == AREAS.columns
    assert collect_sorted_tuples(warehouse.read(AREAS)) == []


def test_changes_are_isolated_until_commit(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(AREAS, areas(spark, north=1))
        assert collect_sorted_tuples(transaction.read(AREAS)) == [(1, "north")]
        assert collect_sorted_tuples(warehouse.read(AREAS)) == []
    assert collect_sorted_tuples(Warehouse(spark, warehouse.root).read(AREAS)) == [
        (1, "north")
    ]


def test_failed_transaction_is_rolled_back(spark, warehouse):
    populate_warehouse(warehouse, {AREAS: [{"area_id": 1}]})
    with pytest.raises(
        ValueError, match="lack product_id bigint"
    ), warehouse.transaction() as transaction:
        transaction.replace(AREAS, areas(spark, north=2))
        transaction.append(PRODUCTS, areas(spark, north=2))
    assert collect_sorted_tuples(warehouse.read(AREAS)) == [(1, None)]


def test_insert_new_skips_existing_keys(spark, warehouse):
    populate_warehouse(
        warehouse,
        {
            READINGS: [
                make_reading("2024-10-01 23:59:59.999999", 1.0),
                make_reading("2024-10-05 00:00", 2.0),
            ]
        },
    )
    incoming_rows = [
        make_reading("2024-10-01 23:59:59.999999", 8.0),
        make_reading("2024-10-01 12:00", 9.0),
    ]
    with warehouse.transaction() as transaction:
        assert collect_sorted_tuples(
            transaction.insert_new(
                READINGS, create_dataframe(spark, READINGS, incoming_rows)
            ),
            "temperature",
        ) == [(9.0,)]
    assert collect_sorted_tuples(warehouse.read(READINGS), "temperature") == [
        (1.0,),
        (2.0,),
        (9.0,),
    ]


def test_reading_distant_days_skips_intermediate_row_groups(spark, tmp_path):
    history = [
        make_reading(f"2024-10-{day:02d} {hour:02d}:00", 1.0)
        for day in range(1, 31)
        for hour in range(24)
    ]
    pq.write_table(
        create_arrow_table(READINGS, history),
        tmp_path / f"{READINGS.name}.parquet",
        row_group_size=24,
    )
    selected_df = Warehouse.copy_of(spark, str(tmp_path)).read(
        READINGS, {"2024-10-30", "2024-10-02", "2024-10-29"}
    )
    assert get_max_operator_output_rows(selected_df) == selected_df.count() == 3 * 24


def test_reading_many_non_contiguous_days_returns_exactly_those_days(spark, tmp_path):
    days = [str(date(2022, 1, 1) + timedelta(offset)) for offset in range(600)]
    history = [
        make_reading(f"{day} 00:00", float(offset)) for offset, day in enumerate(days)
    ]
    warehouse_copy = Warehouse.copy_of(
        spark, write_data_dir(tmp_path, {READINGS: history})
    )
    selected_offsets = [
        offset for offset in range(600) if offset % 7 == 0 or offset % 11 == 0
    ]
    selected_df = warehouse_copy.read(
        READINGS, [days[offset] for offset in selected_offsets]
    )
    assert sorted(row.temperature for row in selected_df.collect()) == selected_offsets
    assert warehouse_copy.read(READINGS, []).isEmpty()


def test_insert_new_matches_imported_keys_with_extreme_years_but_not_null_keys(
    spark, tmp_path
):
    microseconds_per_year = 31_556_952 * 10**6
    timestamps = [
        (year - 1970) * microseconds_per_year for year in (-5, 24, 1969, 2024, 20240)
    ]
    rows = [
        *(
            {"station_id": 1, "date_time": timestamp}
            for timestamp in [*timestamps, None]
        ),
        {"date_time": timestamps[3]},
    ]
    warehouse_copy = Warehouse.copy_of(
        spark, write_data_dir(tmp_path, {READINGS: rows + rows})
    )
    with warehouse_copy.transaction() as transaction:
        inserted_df = transaction.insert_new(
            READINGS, transaction.read(READINGS).distinct()
        )
    assert collect_sorted_tuples(
        inserted_df.selectExpr("station_id IS NULL", "date_time IS NULL")
    ) == [(False, True), (True, False)]


@pytest.mark.parametrize("broadcast_revisions", [0, 100])
def test_latest_upsert_wins_before_and_after_compaction(
    spark, warehouse, monkeypatch, broadcast_revisions
):
    monkeypatch.setattr(warehouse_module, "BROADCAST_REVISIONS", broadcast_revisions)
    monkeypatch.setattr(warehouse_module, "FOLDERS_BEFORE_FOLDING", 2)
    populate_warehouse(
        warehouse,
        {
            AREAS: [
                {"area_id": 1, "area_name": "kept"},
                {"area_id": 2, "area_name": "old"},
            ]
        },
    )
    original_df = warehouse.read(AREAS)
    for updates in ({"a": 2, "b": 3}, {"c": 2}, {"d": 4}, {"e": 4}):
        with warehouse.transaction() as transaction:
            transaction.upsert(AREAS, areas(spark, **updates))
    expected = [(1, "kept"), (2, "c"), (3, "b"), (4, "e")]
    assert collect_sorted_tuples(warehouse.read(AREAS)) == expected
    assert (
        collect_sorted_tuples(compact(warehouse, AREAS))
        == collect_sorted_tuples(warehouse.read(AREAS))
        == expected
    )
    assert collect_sorted_tuples(original_df) == [(1, "kept"), (2, "old")]


def test_compacting_small_appends_preserves_lineage_columns(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLDERS_BEFORE_FOLDING", 2)
    batches = [
        create_dataframe(
            spark, READINGS, [make_reading(f"2024-10-01 0{hour}:00", float(hour))]
        )
        for hour in range(3)
    ]
    for batch_df in (
        batches[0].limit(0),
        batches[0].limit(0),
        batches[0],
        batches[1].selectExpr("*", "7 AS poll"),
        batches[2],
    ):
        with warehouse.transaction() as transaction:
            transaction.insert_new(READINGS, batch_df)
    appended_df = warehouse.snapshot().appended(READINGS, lineage="poll int")
    assert collect_sorted_tuples(appended_df, "temperature", "poll") == [
        (0.0, None),
        (1.0, 7),
        (2.0, None),
    ]
    assert len(appended_df.inputFiles()) == 2


def test_concurrent_writes_to_different_tables_both_commit(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(AREAS, areas(spark, north=1))
        populate_warehouse(warehouse, {PRODUCTS: [{"area_id": 1, "product_id": 1}]})
    assert (warehouse.read(AREAS).count(), warehouse.read(PRODUCTS).count()) == (1, 1)


def test_concurrent_writes_to_same_table_fail_the_later_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as transaction:
        transaction.insert_new(AREAS, areas(spark, slow=1))
        populate_warehouse(warehouse, {AREAS: [{"area_id": 1, "area_name": "fast"}]})
    assert collect_sorted_tuples(warehouse.read(AREAS)) == [(1, "fast")]


def test_warehouse_copy_does_not_modify_source_data(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data", {AREAS: [{"area_id": 1, "area_name": "old"}]}
    )
    original_contents = {path: path.read_bytes() for path in Path(data_dir).iterdir()}
    warehouse_copy = Warehouse.copy_of(spark, data_dir)
    with warehouse_copy.transaction() as transaction:
        transaction.upsert(AREAS, areas(spark, new=1, added=2))
    assert collect_sorted_tuples(warehouse_copy.read(AREAS)) == [
        (1, "new"),
        (2, "added"),
    ]
    assert {
        path: path.read_bytes() for path in Path(data_dir).iterdir()
    } == original_contents
    with pytest.raises(FileExistsError):
        Warehouse.copy_of(spark, data_dir, warehouse_copy.root)


def test_readings_are_partitioned_and_pruned_by_utc_day(warehouse, tmp_path):
    populate_warehouse(
        warehouse,
        {
            READINGS: [
                make_reading("2024-10-01 23:00", 1.0),
                make_reading("2024-10-02 01:00", 2.0),
            ]
        },
    )
    assert sorted(path.name for path in tmp_path.rglob("day=*")) == [
        "day=2024-10-01",
        "day=2024-10-02",
    ]
    single_day_df = filter_time_range(
        warehouse.read(READINGS), "2024-10-02", "2024-10-02 12:00"
    )
    assert collect_sorted_tuples(single_day_df, "temperature") == [(2.0,)]
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(single_day_df)


def test_deleting_a_station_rewrites_only_affected_partitions(spark, warehouse):
    row_to_delete = {"station_id": 2, "date_time": at("2024-10-02 09:00")}
    populate_warehouse(
        warehouse,
        {
            READINGS: [
                *(
                    make_reading(f"2024-10-0{day} 12:00", float(day))
                    for day in (1, 2, 3)
                ),
                row_to_delete,
            ]
        },
    )
    original_files = set(warehouse.read(READINGS).inputFiles())
    with warehouse.transaction() as transaction:
        cascade_delete(
            transaction, STATIONS, create_dataframe(spark, STATIONS, [row_to_delete])
        )
    assert collect_sorted_tuples(
        warehouse.read(READINGS), "station_id", "temperature"
    ) == [(1, 1.0), (1, 2.0), (1, 3.0)]
    assert {
        uri.split("/")[-2]
        for uri in original_files ^ set(warehouse.read(READINGS).inputFiles())
    } == {"day=2024-10-02"}


def test_merge_includes_imported_appended_and_upserted_rows_in_affected_partitions(
    spark, tmp_path
):
    imported_rows = [
        make_reading("2024-10-01 01:00", 1.0),
        make_reading("2024-10-02 01:00", 2.0),
        make_reading("2024-10-02 02:00", 3.0),
    ]
    warehouse_copy = Warehouse.copy_of(
        spark, write_data_dir(tmp_path, {READINGS: imported_rows})
    )
    with warehouse_copy.transaction() as transaction:
        transaction.append(
            READINGS,
            create_dataframe(spark, READINGS, [make_reading("2024-10-02 03:00", 4.0)]),
        )
        updated_rows = [
            make_reading("2024-10-01 01:00", 11.0),
            make_reading("2024-10-02 01:00", 12.0),
        ]
        transaction.upsert(READINGS, create_dataframe(spark, READINGS, updated_rows))
        transaction.merge(
            READINGS,
            create_dataframe(spark, READINGS, [make_reading("2024-10-02 02:00", 30.0)]),
        )
    assert collect_sorted_tuples(warehouse_copy.read(READINGS), "temperature") == [
        (4.0,),
        (11.0,),
        (12.0,),
        (30.0,),
    ]
    assert collect_sorted_tuples(
        warehouse_copy.read(READINGS, ["2024-10-01"]), "temperature"
    ) == [(11.0,)]

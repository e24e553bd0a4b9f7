import json
from datetime import date

import pytest

from fieldstream import tables
from fieldstream.jobs import parcels as parcel_jobs
from fieldstream.jobs import records as record_jobs
from fieldstream.operators import parcels
from fieldstream.plans import farms, reports
from fieldstream.plans.expected import load_expected_sql
from fieldstream.sources.data_folder import read_table
from fieldstream.sources.exports import read_csv, write_feature_collections
from fieldstream.tables import (
    FIELD_RECORDS,
    PARCELS,
    PAYLOADS,
    RECORDS_BY_KIND,
    REJECTED_PAYLOAD_PARTS,
)
from tests.support.brute_force import group_by, is_finite, run_query, parse_polygon_ring
from tests.support.builders import (
    collect_dicts,
    populate_warehouse,
    create_dataframe,
    collect_sorted_tuples,
    write_data_dir,
)
from tests.support.comparison import diff_results, run_sql


@pytest.fixture
def payloads(spark, awkward_dir):
    return read_table(spark, awkward_dir, PAYLOADS)


def assert_ids_are_unique(parcels_df):
    assert (
        parcels_df.count() == parcels_df.select("parcel_id").dropna().distinct().count()
    )


def test_accepted_batches_are_inserted_in_full_exactly_once(copy, payloads):
    before_df = copy.read(PARCELS)
    batches = collect_dicts(parcel_jobs.add_parcel_batches(copy, payloads))
    rejected_entries_df = copy.read(REJECTED_PAYLOAD_PARTS).filter("position > 0")
    parcel_jobs.add_parcel_batches(copy, payloads)

    added_df = copy.read(PARCELS).exceptAll(before_df)
    assert (
        collect_sorted_tuples(added_df, "active")
        == [(True,)] * sum(batch["parcels_added"] for batch in batches)
        != []
    )
    assert (
        rejected_entries_df.count()
        == sum(batch["bad_entries"] for batch in batches)
        > 0
    )
    assert_ids_are_unique(copy.read(PARCELS))


def test_parcel_edits_preserve_other_columns_and_are_idempotent(copy, payloads):
    before = copy.read(PARCELS).toArrow()
    parcel_jobs.apply_edits(copy, payloads)
    after_first_run = copy.read(PARCELS).toArrow()
    parcel_jobs.apply_edits(copy, payloads)
    assert diff_results(after_first_run, before) != ""
    assert (
        diff_results(
            after_first_run.drop_columns(["variety", "sown_on"]),
            before.drop_columns(["variety", "sown_on"]),
        )
        == ""
    )
    assert diff_results(copy.read(PARCELS).toArrow(), after_first_run) == ""


def test_sync_never_deletes_and_rerun_only_updates(copy, payloads):
    before_df = copy.read(PARCELS)
    dry_run_df = parcel_jobs.sync_sets(copy, payloads, compare_only=True)
    assert diff_results(copy.read(PARCELS).toArrow(), before_df.toArrow()) == ""

    assert (
        diff_results(
            parcel_jobs.sync_sets(copy, payloads).toArrow(), dry_run_df.toArrow()
        )
        == ""
    )
    action_counts = dict(collect_sorted_tuples(dry_run_df.groupBy("action").count()))
    after_df = copy.read(PARCELS)
    assert after_df.count() == before_df.count() + action_counts["add"]
    assert (
        after_df.filter("NOT active").count()
        == before_df.filter("NOT active").count() + action_counts["deactivate"]
    )
    assert_ids_are_unique(after_df)
    assert collect_sorted_tuples(parcel_jobs.sync_sets(copy, payloads), "action") == [
        ("update",)
    ] * (action_counts["update"] + action_counts["add"])


def test_deduplication_keeps_existing_harvest_over_later_upload_with_lower_id(
    spark, warehouse
):
    def load_records(*records):
        rows = [
            {
                "record_id": record_id,
                "kind": kind,
                "parcel_id": parcel_id,
                "season": 2024,
            }
            for record_id, kind, parcel_id in records
        ]
        outcomes_df = record_jobs.load_records(
            warehouse, create_dataframe(spark, FIELD_RECORDS, rows)
        )
        return collect_sorted_tuples(
            outcomes_df, "record_id", "outcome", "kept_record_id"
        )

    populate_warehouse(warehouse, {PARCELS: [{"parcel_id": 1}]})
    first_batch = [(5, "harvest", 1), (6, "lab", 1), (7, "harvest", 2)]
    assert load_records(*first_batch) == [
        (5, "inserted", 5),
        (6, "invalid", None),
        (7, "no_parcel", None),
    ]
    assert load_records((4, "harvest", 1), *first_batch)[:2] == [
        (4, "duplicate", 5),
        (5, "duplicate", 5),
    ]
    assert {
        kind: warehouse.read(table).count() for kind, table in RECORDS_BY_KIND.items()
    } == {
        "harvest": 1,
        "irrigation": 0,
        "operation": 0,
        "lab": 0,
    }
    assert collect_sorted_tuples(
        warehouse.read(tables.REJECTED_RECORDS), "record_id", "reason"
    ) == [(6, "invalid"), (7, "no_parcel")]


def test_record_edits_are_idempotent(copy, payloads):
    remaining_df = (
        record_jobs.apply_edits(copy, payloads)
        .filter("outcome != 'deleted'")
        .drop("outcome")
    )
    record_jobs.apply_edits(copy, payloads)
    assert (
        diff_results(
            copy.read(FIELD_RECORDS).select("record_id", "amount").toArrow(),
            remaining_df.toArrow(),
        )
        == ""
    )


def test_unit_record_fan_out_is_idempotent(copy):
    parcel_records_df = record_jobs.fan_out(copy, copy.read(FIELD_RECORDS))
    assert record_jobs.fan_out(copy, copy.read(FIELD_RECORDS)).isEmpty()
    assert copy.read(tables.PARCEL_RECORDS).count() == parcel_records_df.count() > 0


def test_malformed_value_lines_are_quarantined(spark, warehouse):
    lines = [
        "parcela,fecha,producto,valor",
        "1,2024-12-20,ndvi,0.5",
        "1,2024-12-20",
        "x,2024-12-20,ndvi,1",
        "",
    ]
    payload = {
        "payload_id": 1,
        "kind": "values",
        "status": 200,
        "area_id": 3,
        "body": "\n".join(lines),
    }
    day = date(2024, 12, 20)
    values_df = parcel_jobs.read_index_values(
        warehouse, create_dataframe(spark, PAYLOADS, [payload]), day, day
    )
    assert collect_sorted_tuples(values_df) == [(3, 1, day, "ndvi", 0.5)]
    assert collect_sorted_tuples(
        warehouse.read(REJECTED_PAYLOAD_PARTS), "position", "reason", "content"
    ) == [
        (3, "not four fields", lines[2]),
        (4, "parcela is no integer", lines[3]),
    ]


@pytest.mark.parametrize(
    "export", [farms.export_field_records, reports.export_daily_climate]
)
def test_csv_exports_round_trip_exactly(spark, awkward_dir, tmp_path, export):
    exported_df = export(spark, awkward_dir, str(tmp_path / "csv"))
    reloaded_df = read_csv(spark, tmp_path / "csv", exported_df.schema).select(
        exported_df.columns
    )
    assert (
        diff_results(
            reloaded_df.toArrow(),
            run_sql(load_expected_sql()[export.__name__], awkward_dir),
        )
        == ""
    )


def test_record_export_partitions_contain_only_csv_files(spark, tmp_path):
    parcel_rows = [
        {"parcel_id": 1, "area_id": 7, "code": "A"},
        {"parcel_id": 2, "area_id": 8, "code": ""},
    ]
    record_rows = [
        {"record_id": 2, "parcel_id": 1, "kind": "lab", "note": ' a,"b"'},
        *[{"record_id": 1, "parcel_id": 1, "kind": "lab", "note": ""}] * 2,
        {"record_id": 3, "parcel_id": 2, "kind": ""},
        {"record_id": 4, "parcel_id": None, "kind": "lab"},
    ]
    data_dir = write_data_dir(
        tmp_path / "data", {PARCELS: parcel_rows, FIELD_RECORDS: record_rows}
    )
    output_dir = tmp_path / "csv"
    assert farms.export_field_records(spark, data_dir, str(output_dir)).count() == 3
    files = sorted(output_dir.glob("*/*/*"))
    assert {path.suffix for path in files} == {".csv"}
    lines_by_path = {path: path.read_text().splitlines() for path in files}
    assert {header for header, *_ in lines_by_path.values()} == {
        "record_id,parcel_id,code,season,record_date,amount,note"
    }
    assert [
        (*path.parts[-3:-1], line) for path in files for line in lines_by_path[path][1:]
    ] == [
        ("area_id=7", "kind=lab", "1,1,A,,,,"),
        ("area_id=7", "kind=lab", '2,1,A,,,," a,""b"""'),
        ("area_id=8", "kind=__HIVE_DEFAULT_PARTITION__", "3,2,,,,,"),
    ]
    assert (output_dir / "_SUCCESS").exists()

    spark.range(1).write.parquet(str(tmp_path / "later"))
    assert list((tmp_path / "later").glob(".*.crc"))


def expected_feature(parcel):
    ring = parse_polygon_ring(parcel["outline"])
    hectares = parcel["hectares"]
    return {
        "type": "Feature",
        "id": parcel["parcel_id"],
        "geometry": ring and {"type": "Polygon", "coordinates": [ring]},
        "properties": {name: parcel[name] for name in ("code", "unit", "variety")}
        | {"hectares": hectares if is_finite(hectares) else None},
    }


def get_active_parcels_by_area(data_dir):
    return group_by(
        run_query(data_dir, "FROM parcels WHERE active ORDER BY parcel_id"),
        lambda row: row["area_id"],
    )


def test_every_active_parcel_is_exported_as_geojson_feature(spark, data_dir):
    features = collect_sorted_tuples(farms.export_parcels_geojson(spark, data_dir))
    assert [(*row[:-1], json.loads(row[-1])) for row in features] == sorted(
        (
            parcel["parcel_id"],
            area_id,
            position,
            parse_polygon_ring(parcel["outline"]),
            expected_feature(parcel),
        )
        for area_id, area_parcels in get_active_parcels_by_area(data_dir).items()
        for position, parcel in enumerate(area_parcels, start=1)
    )


def test_multipart_write_produces_one_feature_collection_per_area(
    spark, awkward_dir, tmp_path
):
    features_df = parcels.to_geojson_features(read_table(spark, awkward_dir, PARCELS))
    write_feature_collections(features_df, str(tmp_path / "out"), features_per_part=15)
    assert {
        path.name: json.loads(path.read_bytes())
        for path in (tmp_path / "out").iterdir()
    } == {
        f"{area_id}.geojson": {
            "type": "FeatureCollection",
            "features": list(map(expected_feature, area_parcels)),
        }
        for area_id, area_parcels in get_active_parcels_by_area(awkward_dir).items()
    }


def test_pagination_supports_custom_sort_column(spark):
    codes = {1: None, 2: "b", 3: "a", 4: "b"}
    parcels_df = create_dataframe(
        spark,
        PARCELS,
        [
            {"parcel_id": n, "area_id": 1, "code": code, "active": n != 2}
            for n, code in codes.items()
        ],
    )
    pages_df = parcels.paginate_parcels(
        parcels_df,
        page_size=3,
        order_by="code",
        descending=False,
        include_inactive=True,
    )
    assert collect_sorted_tuples(pages_df, "page_no", "page_pos", "parcel_id") == [
        (1, 1, 3),
        (1, 2, 2),
        (1, 3, 4),
        (2, 1, 1),
    ]


def test_histogram_supports_custom_bins_and_parcel_filter(spark, awkward_dir):
    histogram_df = farms.parcel_value_histogram(
        spark, awkward_dir, edges=[0, 2], labels=["below", "above"], parcel_ids=[1, 2]
    )
    expected = run_query(
        awkward_dir,
        """
        WITH $index_values
        SELECT count(*) FILTER (index_value < 0) AS below, count(*) FILTER (index_value >= 0) AS above
        FROM index_values JOIN parcels USING (area_id, parcel_id)
        WHERE active AND product_name = 'ndvi' AND parcel_id IN (1, 2)
        """,
    )
    assert [
        dict(collect_sorted_tuples(histogram_df.groupBy("label").sum("parcel_count")))
    ] == expected

import hashlib
import json
import struct
import zipfile
import zlib
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from fieldstream import tables
from fieldstream.functions.legends import Legend
from fieldstream.jobs import areas, image_loads, image_store, render_orders
from fieldstream.operators import catalogue, object_store
from fieldstream.plans import imagery
from fieldstream.sources import archives
from fieldstream.sources.data_folder import read_table
from fieldstream.sources.files import read_object_buckets
from fieldstream.sources.rasters import decode_rasters
from fieldstream.sources.tasks import unescape_path, safe_name
from fieldstream.sources.warehouse import Transaction, Warehouse
from fieldstream.tables import (
    AREAS,
    CATALOGUE,
    OBJECTS,
    PARCELS,
    PAYLOADS,
    PRODUCTS,
    REJECTED_PAYLOAD_PARTS,
)
from tests.support.brute_force import (
    clip_rasters_to_parcels,
    group_by,
    compute_parcel_masks,
    run_query,
    read_raster,
)
from tests.support.builders import (
    at,
    collect_dicts,
    populate_warehouse,
    create_dataframe,
    build_geotiff,
    build_polygon_wkt,
    collect_sorted_tuples,
    write_data_dir,
    zip_bytes,
)
from tests.support.comparison import diff_against_rows
from tests.support.physical import get_shuffled_columns

NEW_YEARS_EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)


@pytest.fixture
def payloads(spark):
    api_areas = [
        (1, "norte", True),
        (2, "sur", True),
        (3, "sur", True),
        (4, "vieja", False),
    ]
    link = {"download_link": "https://share.example/file/d/x/view"}
    responses = [
        (
            "user",
            None,
            {
                "areas": [
                    dict(zip(("id", "nombre", "activo"), area)) for area in api_areas
                ]
            },
            None,
        ),
        *(
            ("products", area_id, [{"id": 7, "nombre": "ndvi"}], None)
            for area_id in (1, 4)
        ),
        (
            "download",
            1,
            link,
            zip_bytes(
                ("20241231.tif", b"first"), ("leeme.txt", b""), ("20250101.tif", b"hot")
            ),
        ),
        (
            "download",
            1,
            link,
            zip_bytes(("20241231.tif", b"reprocessed"), ("20241101.tif", b"too early")),
        ),
        # Synthetic corrupt archive.
        ("download", 1, link, b"PK cut"),
        ("download", 4, link, zip_bytes(("20241231.tif", b"inactive"))),
    ]
    common_fields = {
        "status": 200,
        "landed_at": at("2025-01-01 10:00"),
        "product_name": "ndvi",
    }
    rows = [
        {
            "payload_id": payload_id,
            "kind": kind,
            "area_id": area_id,
            "body": json.dumps(body),
            "zip_bytes": archive,
            **common_fields,
        }
        for payload_id, (kind, area_id, body, archive) in enumerate(responses)
    ]
    return create_dataframe(spark, PAYLOADS, rows)


def compute_etag(content):
    return f'"{hashlib.md5(content).hexdigest()}"'


def test_retry_after_failed_load_completes_without_duplicates(
    warehouse, payloads, monkeypatch
):
    def fail_on_catalogue_append(
        transaction, table, rows, in_ranges=False, original_append=Transaction.append
    ):
        if table == CATALOGUE:
            raise OSError("storage is unreachable")
        return original_append(transaction, table, rows, in_ranges)

    areas.refresh_areas(warehouse, payloads)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(Transaction, "append", fail_on_catalogue_append)
        image_loads.load_date_range(warehouse, payloads, NEW_YEARS_EVE, NEW_YEAR)
    assert warehouse.read(OBJECTS).isEmpty()

    reversed_range_df = image_loads.load_date_range(
        warehouse, payloads, NEW_YEAR, NEW_YEARS_EVE
    )
    assert collect_sorted_tuples(reversed_range_df, "outcome") == [("inserted",)] * 2
    assert collect_sorted_tuples(
        image_loads.load_last_ten_days(warehouse, payloads, NEW_YEAR)
    ) == [(NEW_YEAR, 1, 7, 2, 0, 2)]
    assert collect_sorted_tuples(
        warehouse.read(OBJECTS), "object_key", "tier", "file_bytes"
    ) == [
        ("norte/ndvi/2024-12-31.tif", "cold", b"reprocessed"),
        ("norte/ndvi/2025-01-01.tif", "hot", b"hot"),
    ]
    assert collect_sorted_tuples(warehouse.read(CATALOGUE), *CATALOGUE.columns) == [
        (1, 7, at("2024-12-31 00:00"), compute_etag(b"first")),
        (1, 7, at("2025-01-01 00:00"), compute_etag(b"hot")),
    ]
    assert collect_sorted_tuples(warehouse.read(REJECTED_PAYLOAD_PARTS)) == [
        ("download", 3, 2, "bad_name", "leeme.txt"),
        ("download", 5, 0, "bad_archive", None),
    ]


def test_date_range_over_twelve_days_is_rejected(warehouse, payloads):
    with pytest.raises(ValueError, match="12 days"):
        image_loads.load_date_range(warehouse, payloads, date(2025, 1, 14), NEW_YEAR)
    with pytest.raises(ValueError, match="12 days"):
        image_loads.load_area(warehouse, payloads, "norte", NEW_YEAR, date(2025, 1, 14))


@pytest.mark.parametrize(("name", "matches"), [("sur", 2), ("vieja", 0)])
def test_ambiguous_or_unknown_area_loads_nothing(
    warehouse, payloads, caplog, name, matches
):
    assert image_loads.load_area(
        warehouse, payloads, name, NEW_YEARS_EVE, NEW_YEAR
    ).isEmpty()
    assert warehouse.read(OBJECTS).isEmpty()
    assert (
        f"{matches} active areas are named '{name}'" in caplog.text
        and "table valid_area_names" in caplog.text
    )
    assert collect_sorted_tuples(warehouse.read(tables.VALID_AREA_NAMES)) == [
        ("norte", 1)
    ]


def test_valid_area_names_are_reported_without_truncation(spark, warehouse):
    api_areas = [
        {"id": area_id, "nombre": f"lote {area_id}", "activo": True}
        for area_id in range(150)
    ]
    body = json.dumps({"areas": api_areas})
    payloads_df = create_dataframe(
        spark,
        PAYLOADS,
        [{"payload_id": 1, "kind": "user", "status": 200, "body": body}],
    )
    image_loads.load_area(warehouse, payloads_df, "lote", NEW_YEARS_EVE, NEW_YEAR)
    assert warehouse.read(tables.VALID_AREA_NAMES).count() == 150


def append_download(payloads, payload_id, archive):
    template_df = payloads.filter("payload_id = 3")
    return payloads.union(
        template_df.withColumns(
            {"payload_id": lit(payload_id), "zip_bytes": lit(archive)}
        )
    )


def test_bad_checksum_is_detected_outside_date_range(warehouse, payloads):
    # Deliberately corrupt the archive member's bytes.
    corrupt_archive = zip_bytes(("20230101.tif", b"pixels")).replace(
        b"pixels", b"damage"
    )
    image_loads.load_date_range(
        warehouse,
        append_download(payloads, 9, corrupt_archive),
        NEW_YEARS_EVE,
        NEW_YEAR,
    )
    assert ("download", 9, 0, "bad_archive", None) in collect_sorted_tuples(
        warehouse.read(REJECTED_PAYLOAD_PARTS)
    )


def test_incremental_load_reads_only_new_archives_and_writes_only_changed_images(
    warehouse, payloads
):
    def count_images_on_disk():
        files = Path(warehouse.root.removeprefix("file:"), OBJECTS.name).rglob(
            "*.parquet"
        )
        return sum(pq.read_metadata(path).num_rows for path in files)

    image_loads.load_date_range(warehouse, payloads, NEW_YEARS_EVE, NEW_YEAR)
    # Corrupt the processed archives so that reading one again would fail or be reported as rejected.
    corrupt_payloads_df = payloads.withColumn("zip_bytes", lit(b"gone"))
    assert (
        image_loads.load_date_range(
            warehouse, corrupt_payloads_df, NEW_YEARS_EVE, NEW_YEAR
        ).count()
        == 2
    )
    assert (count_images_on_disk(), warehouse.read(REJECTED_PAYLOAD_PARTS).count()) == (
        2,
        2,
    )

    for payload_id, content in [(8, b"sharper"), (9, b"sharpest")]:
        archive = zip_bytes(("20241231.tif", b"reprocessed"), ("20250101.tif", content))
        updated_payloads_df = append_download(corrupt_payloads_df, payload_id, archive)
        image_loads.load_date_range(
            warehouse, updated_payloads_df, NEW_YEARS_EVE, NEW_YEAR
        )
    assert count_images_on_disk() == 4
    assert collect_sorted_tuples(warehouse.read(OBJECTS), "tier", "file_bytes") == [
        ("cold", b"reprocessed"),
        ("hot", b"sharpest"),
    ]
    assert "file_bytes" not in get_shuffled_columns(warehouse.read(OBJECTS))


def test_backfill_commits_each_scheduled_run_separately(spark, awkward_dir, copy):
    initial_version = copy.snapshot().version
    run_dates = [date(2024, 12, 21), NEW_YEARS_EVE, NEW_YEAR, date(2025, 1, 12)]
    image_loads.backfill_runs(copy, read_table(spark, awkward_dir, PAYLOADS), run_dates)
    assert copy.snapshot().version == initial_version + 4


def test_refresh_areas_is_idempotent(spark, awkward_dir, copy):
    payloads_df = read_table(spark, awkward_dir, PAYLOADS)
    first_run_df = areas.refresh_areas(copy, payloads_df)
    rejected_rows = collect_sorted_tuples(
        copy.read(REJECTED_PAYLOAD_PARTS), "payload_id", "kind", "reason"
    )
    second_run_df = areas.refresh_areas(copy, payloads_df)
    assert collect_sorted_tuples(
        second_run_df.drop("new_area", "new_product")
    ) == collect_sorted_tuples(first_run_df.drop("new_area", "new_product"))
    assert second_run_df.filter("new_area OR new_product").isEmpty()
    invalid_payloads_df = imagery.unusable_payload_listing(spark, awkward_dir).filter(
        "kind IN ('user', 'products')"
    )
    assert (
        collect_sorted_tuples(
            copy.read(REJECTED_PAYLOAD_PARTS), "payload_id", "kind", "reason"
        )
        == rejected_rows
        == collect_sorted_tuples(invalid_payloads_df)
    )


def test_archive_is_fully_validated_before_any_member_is_used(spark):
    valid_archive = zip_bytes(("a", bytes(3 << 20)), ("b", b"two"))
    # Deliberately corrupt the last member of the second archive.
    archives_df = spark.createDataFrame(
        [(1, valid_archive), (2, valid_archive.replace(b"two", b"owt"))],
        "id int, zip_bytes binary",
    )
    members = collect_sorted_tuples(
        archives.validate_archives(archives_df), "id", "member_pos", "size_bytes"
    )
    assert members == [(1, 1, 3 << 20), (1, 2, 3), (2, 0, None)]


def test_corrupt_archives_and_rasters_do_not_fail_the_job(spark):
    # Fuzz valid files by overwriting random bytes.
    def create_fuzzed_df(content):
        rng = np.random.default_rng(0)
        samples = np.tile(np.frombuffer(content, np.uint8), (4000, 1))
        np.put_along_axis(
            samples,
            rng.integers(len(content), size=(4000, 3)),
            rng.choice([0, 1, 8, 12, 14, 255], (4000, 3)),
            1,
        )
        return spark.createDataFrame(
            [(sample.tobytes(),) for sample in samples], "content binary"
        )

    members_df = archives.validate_archives(
        create_fuzzed_df(zip_bytes(("a", b"one"), ("ñ", b"two"))).toDF("zip_bytes")
    )
    assert collect_sorted_tuples(members_df.select("member_pos").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]
    rasters_df = decode_rasters(
        create_fuzzed_df(build_geotiff(np.ones((4, 4)), 0.0, 0.0, 1.0)).toDF(
            "file_bytes"
        )
    )
    assert (
        rasters_df.filter(
            "(error IS NULL) = (length(pixels) <=> grid.width * grid.height AND grid IS NOT NULL)"
        ).count()
        == 4000
    )


def test_exported_archive_contents_match_source_objects(spark, awkward_dir, tmp_path):
    imagery.export_image_archives(spark, awkward_dir, str(tmp_path / "zips"))
    expected = {}
    for row in run_query(
        awkward_dir,
        "WITH $objects FROM objects WHERE image_date IS NOT NULL AND file_bytes != ''",
    ):
        path_parts = [
            row["tier"],
            row["area_name"],
            row["product_name"],
            "{area_name}_{product_name}_images_{tier}.zip".format(**row),
        ]
        expected[
            tmp_path.joinpath("zips", *map(safe_name, path_parts)),
            f"{row['image_date']}.tif",
        ] = row["file_bytes"]
    archives_by_path = {
        path: zipfile.ZipFile(path) for path in tmp_path.rglob("*") if path.is_file()
    }
    assert {
        (path, name): archive.read(name)
        for path, archive in archives_by_path.items()
        for name in archive.namelist()
    } == expected
    assert {
        member.compress_type
        for archive in archives_by_path.values()
        for member in archive.infolist()
    } == {zipfile.ZIP_DEFLATED}
    with pytest.raises(FileExistsError):
        imagery.export_image_archives(spark, awkward_dir, str(tmp_path / "zips"))


def test_escaped_names_prevent_path_traversal_and_round_trip(spark):
    names = ["..", "", "%", "%-", "a/b", "a%2Fb", "a+ b", "%+/+", "_hidden"]
    names += ["." * 400, "ñ" * 300 + "1.zip", "ñ" * 300 + "2.zip"]
    escaped_names = [safe_name(name) for name in names]
    assert all(
        part[0] not in "._" and len(part.encode()) <= 255
        for name in escaped_names
        for part in name.split("/")
    )
    paths_df = spark.createDataFrame(
        [(path,) for path in [*escaped_names, "50% a%20b"]], "path string"
    )
    assert [row[0] for row in paths_df.select(unescape_path("path")).collect()] == [
        *names,
        "50% a%20b",
    ]


def test_long_and_escaped_keys_round_trip_through_export_and_import(spark, tmp_path):
    rows = sorted(
        (f"{area}/ndvi/2025-01-01.tif", "hot", b"x")
        for area in ("ñ" * 256, "lote 50%", "_norte")
    )
    objects_df = spark.createDataFrame(
        rows, "object_key string, tier string, file_bytes binary"
    )
    assert collect_sorted_tuples(
        image_store.export_files(objects_df, str(tmp_path / "out"))
    ) == [(*row[:2], 1) for row in rows]
    assert (
        collect_sorted_tuples(
            read_object_buckets(spark, {"hot": str(tmp_path / "out/hot")}).drop(
                "modified_at"
            )
        )
        == rows
    )


def test_images_round_trip_through_buckets(spark, tmp_path):
    rows = [
        ("el llanó/ndvi/2024-12-31.tif", "cold", b"old"),
        ("el llanó/ndvi/2025-01-01.tif", "hot", b"new"),
    ]
    objects_df = spark.createDataFrame(
        rows, "object_key string, tier string, file_bytes binary"
    )
    assert (
        image_store.export_files(objects_df, str(tmp_path / "my buckets")).count() == 2
    )
    files_df = read_object_buckets(
        spark, {tier: str(tmp_path / "my buckets" / tier) for tier in ("hot", "cold")}
    )
    assert collect_sorted_tuples(files_df.drop("modified_at")) == rows
    assert collect_sorted_tuples(
        object_store.find_image(files_df, "el llanó", "ndvi", NEW_YEAR), "file_bytes"
    ) == [(b"new",)]
    assert object_store.find_image(
        files_df, "el llanó", "ndvi", NEW_YEAR, partition_year=2026
    ).isEmpty()
    assert collect_sorted_tuples(
        object_store.list_image_dates(files_df, "cold", "el llanó/"), "image_dates"
    ) == [([NEW_YEARS_EVE],)]


def test_fetched_images_match_source_bytes(spark, awkward_dir, tmp_path):
    imagery.fetch_catalogued_images(spark, awkward_dir, str(tmp_path / "fetched"))
    fetched_rows = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "fetched")).filter("found"),
        *OBJECTS.key,
        "file_bytes",
    )
    assert fetched_rows
    assert set(fetched_rows) <= set(
        collect_sorted_tuples(
            read_table(spark, awkward_dir, OBJECTS), *OBJECTS.key, "file_bytes"
        )
    )


def test_retiering_preserves_retained_objects_and_is_idempotent(copy):
    before_df = copy.read(OBJECTS)
    retained_df = before_df.join(image_store.retier(copy), list(OBJECTS.key)).filter(
        "action != 'drop'"
    )
    expected_df = retained_df.selectExpr(
        "object_key", "coalesce(target_tier, tier) AS tier", "modified_at", "file_bytes"
    )
    assert collect_sorted_tuples(copy.read(OBJECTS)) == collect_sorted_tuples(
        expected_df
    )
    assert collect_sorted_tuples(
        image_store.retier(copy).select("action").distinct()
    ) == [("ignore",), ("keep",)]


def test_clipping_preserves_georeferencing_and_keeps_only_parcel_pixels(
    awkward_dir, copy
):
    image_store.clip_to_parcels(copy)
    clipped_rasters = {
        (key, tier): read_raster(content)
        for key, tier, content in collect_sorted_tuples(
            copy.read(tables.CLIPPED_RASTERS)
        )
    }
    expected = list(compute_parcel_masks(awkward_dir))
    assert len(clipped_rasters) == len(expected) > 0
    for image, pixels, masks in expected:
        _, longitudes, latitudes = read_raster(image["file_bytes"])
        masked_pixels = pixels * np.any(list(masks.values()), axis=0)
        np.testing.assert_array_equal(
            clipped_rasters[image["object_key"], image["tier"]],
            (masked_pixels, longitudes, latitudes),
        )

    images = run_query(
        awkward_dir, "WITH $objects FROM objects WHERE image_date IS NOT NULL"
    )
    unreadable_keys = sorted(
        (row["object_key"], row["tier"])
        for row in images
        if read_raster(row["file_bytes"]) is None
    )
    assert (
        collect_sorted_tuples(copy.read(tables.UNREADABLE_RASTERS), *OBJECTS.key)
        == unreadable_keys
    )


def test_large_raster_with_wide_parcels_is_clipped_exactly(spark, tmp_path):
    rng = np.random.default_rng(7)
    pixels = rng.integers(256, size=(300, 701))
    outlines = [
        build_polygon_wkt(*rng.uniform((-1, -1), (8, 4), (7, 2)).round(6).tolist())
        for _ in range(6)
    ]
    rows_by_table = {
        AREAS: [{"area_id": 1, "area_name": "sur"}],
        PARCELS: [
            {"parcel_id": n, "area_id": 1, "active": True, "outline": wkt}
            for n, wkt in enumerate(outlines)
        ],
        OBJECTS: [
            {
                "object_key": "sur/ndvi/2025-01-01.tif",
                "tier": "hot",
                "file_bytes": build_geotiff(pixels, 0, 3, 0.01),
            }
        ],
    }
    data_dir = write_data_dir(tmp_path, rows_by_table)
    warehouse = Warehouse.copy_of(spark, data_dir)
    statistics = image_store.clip_to_parcels(warehouse).toArrow()
    assert diff_against_rows(statistics, list(clip_rasters_to_parcels(data_dir))) == ""
    [(_, _, masks)], [(clipped_bytes,)] = compute_parcel_masks(
        data_dir
    ), collect_sorted_tuples(warehouse.read(tables.CLIPPED_RASTERS), "file_bytes")
    np.testing.assert_array_equal(
        read_raster(clipped_bytes)[0], pixels * np.any(list(masks.values()), axis=0)
    )


def decode_png_colours(png):
    """Decode a palette PNG into rows of `#rrggbb` strings, with None for transparent pixels."""
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(png):
        length, chunk_type = struct.unpack_from(">I4s", png, offset)
        chunks[chunk_type] = png[offset + 8 : offset + 8 + length]
        assert struct.unpack_from(">I", png, offset + 8 + length) == (
            zlib.crc32(chunk_type + chunks[chunk_type]),
        )
        offset += length + 12
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    palette = [
        f"#{red:02x}{green:02x}{blue:02x}"
        for red, green, blue in struct.iter_unpack("3B", chunks[b"PLTE"])
    ]
    opacity = chunks[b"tRNS"].ljust(256, b"\xff")
    indices = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )[:, 1:]
    return [
        [palette[index] if opacity[index] else None for index in row] for row in indices
    ]


def test_selected_parcels_are_rendered_in_legend_colours(warehouse, tmp_path):
    raster = build_geotiff(
        np.array([[1, 255, 9], [0, 127, 9]]), west=10.0, north=2.0, pixel_size=1.0
    )
    outlines = [
        build_polygon_wkt((10, 0), (12, 0), (12, 2), (10, 2)),
        build_polygon_wkt((12, 0), (13, 0), (13, 2), (12, 2)),
    ]
    populate_warehouse(
        warehouse,
        {
            AREAS: [{"area_id": 1, "area_name": "sur"}],
            PARCELS: [
                {"parcel_id": n, "area_id": 1, "active": True, "outline": wkt}
                for n, wkt in enumerate(outlines)
            ],
            OBJECTS: [
                {
                    "object_key": f"sur/ndvi/{day}.tif",
                    "tier": "hot",
                    "file_bytes": raster,
                }
                for day in (NEW_YEARS_EVE, NEW_YEAR)
            ],
        },
    )
    legends = {"ndvi": Legend((0.5, 1.0), ("weak", "strong"), ("#ff0000", "#00ff00"))}
    input_dfs = map(warehouse.read, (OBJECTS, AREAS, PARCELS))
    archives_df = image_store.render_colour_images(
        *input_dfs,
        str(tmp_path / "out"),
        start=NEW_YEAR,
        parcel_ids=[0],
        legends=legends,
    )
    assert collect_sorted_tuples(archives_df, "zip_name", "images") == [
        ("sur_ndvi_colour_hot.zip", 1)
    ]
    archive = zipfile.ZipFile(tmp_path / "out/hot/sur/ndvi/sur_ndvi_colour_hot.zip")
    assert decode_png_colours(archive.read("2025-01-01.png")) == [
        ["#ff0000", "#00ff00", None],
        [None, "#ff0000", None],
    ]
    assert list(map(float, archive.read("2025-01-01.pgw").split())) == [
        1,
        0,
        0,
        -1,
        10.5,
        1.5,
    ]
    assert [entry["label"] for entry in json.loads(archive.read("legend.json"))] == [
        "weak",
        "strong",
    ]


def test_each_render_request_uses_its_own_parcels_date_range_and_legend(
    spark, tmp_path
):
    raster = build_geotiff(
        np.array([[49, 50, 100], [0, 149, 150]]), west=10.0, north=2.0, pixel_size=1.0
    )
    outlines = [
        build_polygon_wkt((10, 0), (12, 0), (12, 2), (10, 2)),
        build_polygon_wkt((12, 0), (13, 0), (13, 2), (12, 2)),
    ]
    parcels = [
        {"parcel_id": n, "area_id": 1, "active": True, "outline": wkt}
        for n, wkt in enumerate(outlines)
    ]
    objects = [
        {"object_key": f"sur/ndvi/{NEW_YEAR}.tif", "tier": tier, "file_bytes": raster}
        for tier in "ab"
    ]
    red, green = "#ff0000", "#00ff00"
    legends = [
        (1, "ndvi", 1, [100.0, 150.0], None, [red, green.upper()]),
        (2, "ndvi", 1, [100.0, float("nan")], None, [red, red]),
        (3, "ndvi", 1, [100.0, 100.0], None, [red, red]),
        (4, "ndvi", 1, [100.0, 200.0], None, [red, None]),
        (5, "ndvi", None, [1.0, 256.0], ["a", "b"], [red, red]),
    ]
    requests = [
        (1, 1, "ndvi", NEW_YEAR, NEW_YEARS_EVE, None),
        (2, 1, "ndvi", NEW_YEAR, NEW_YEAR, [1, 1, None, 77]),
        (3, 1, "ndvi", NEW_YEAR, NEW_YEAR, []),
        (4, 1, "ndvi", NEW_YEARS_EVE, NEW_YEARS_EVE, None),
        (5, 1, "NDVI", NEW_YEAR, NEW_YEAR, None),
        (6, 1, "ndvi", None, NEW_YEAR, None),
        (7, 2, "ndvi", NEW_YEAR, NEW_YEAR, None),
    ]
    outcomes_df = render_orders.render_orders(
        spark.createDataFrame(requests, tables.RENDER_REQUESTS.schema),
        spark.createDataFrame(legends, tables.LEGENDS.schema),
        create_dataframe(spark, OBJECTS, objects),
        create_dataframe(spark, AREAS, [{"area_id": 1, "area_name": "sur"}]),
        create_dataframe(spark, PARCELS, parcels),
        str(tmp_path / "out"),
    )
    assert collect_sorted_tuples(outcomes_df) == [
        (1, "rendered", 1, 1, "1.zip"),
        (2, "rendered", 1, 1, "2.zip"),
        (3, "nothing_to_show", 1, 0, None),
        (4, "nothing_to_show", 1, 0, None),
        (5, "no_legend", None, 0, None),
        (6, "bad_period", 1, 0, None),
        (7, "unknown_area", 5, 0, None),
    ]
    assert [
        decode_png_colours(
            zipfile.ZipFile(tmp_path / f"out/{n}.zip").read(f"{NEW_YEAR}.png")
        )
        for n in (1, 2)
    ] == [
        [[None, red, green], [None, green, None]],
        [[None, None, green], [None, None, None]],
    ]


def test_valid_sample_requests_render_all_matching_dates(spark, sample_dir):
    outcomes = {
        row["request_id"]: row
        for row in collect_dicts(imagery.render_requested_images(spark, sample_dir))
    }
    area_names = dict(collect_sorted_tuples(read_table(spark, sample_dir, AREAS)))
    area_parcel_pairs = collect_sorted_tuples(
        read_table(spark, sample_dir, PARCELS), "area_id", "parcel_id"
    )
    rasters_by_area_product = group_by(
        compute_parcel_masks(sample_dir),
        lambda entry: (entry[0]["area_name"], entry[0]["product_name"]),
    )
    for request in collect_dicts(read_table(spark, sample_dir, tables.RENDER_REQUESTS)):
        if (result := outcomes.pop(request["request_id"]))["outcome"] in (
            "rendered",
            "nothing_to_show",
        ):
            start_date, end_date = sorted([request["start_date"], request["end_date"]])
            area_parcel_ids = {
                parcel_id
                for area_id, parcel_id in area_parcel_pairs
                if area_id == request["area_id"]
            }
            selected_ids = (
                area_parcel_ids
                if request["parcel_ids"] is None
                else area_parcel_ids.intersection(request["parcel_ids"])
            )
            rasters = rasters_by_area_product[
                area_names[request["area_id"]], request["product_name"]
            ]
            dates = {
                image["image_date"]
                for image, _, masks in rasters
                if masks.keys() & selected_ids
            }
            assert result["images"] == sum(
                start_date <= day <= end_date for day in dates
            )
    assert not outcomes


def test_every_raster_overlapping_a_parcel_is_rendered(spark, data_dir):
    def get_group_key(row):
        return row["area_name"], row["product_name"], row["tier"]

    expected = group_by(
        (image for image, _, _ in compute_parcel_masks(data_dir)), get_group_key
    )
    archive_rows = collect_dicts(imagery.render_parcel_colour_images(spark, data_dir))
    assert {get_group_key(row): row["images"] for row in archive_rows} == {
        key: len(images) for key, images in expected.items()
    }


def test_areas_and_products_can_be_looked_up_by_id(spark):
    areas_df = create_dataframe(
        spark, AREAS, [{"area_id": 1, "area_name": "sur"}, {"area_id": 2}]
    )
    products_df = create_dataframe(
        spark,
        PRODUCTS,
        [{"area_id": 1, "product_id": n, "product_name": f"p{n}"} for n in (0, 1)],
    )
    assert collect_sorted_tuples(
        catalogue.product_listing(areas_df, products_df, 1, 0)
    ) == [(1, 0, "p0", "sur")]
    assert collect_sorted_tuples(
        catalogue.area_documents(areas_df, products_df, 2)
    ) == [(2, None, [])]
    assert catalogue.area_documents(areas_df, products_df, 3).isEmpty()

from datetime import date

import numpy as np

from fieldstream.jobs import image_store
from fieldstream.jobs.tiered_store import TieredStore, download_images, fetch_image
from fieldstream.operators.composites import monthly_composites
from fieldstream.operators.object_store import parse_image_keys
from fieldstream.sources.data_folder import read_tables
from fieldstream.sources.rasters import decode_rasters
from fieldstream.tables import CATALOGUE, COMPOSITES, OBJECTS, UNREADABLE_RASTERS
from tests.support.brute_force import read_raster
from tests.support.builders import (
    populate_warehouse,
    create_dataframe,
    build_geotiff,
    collect_sorted_tuples,
)
from tests.support.comparison import diff_results, run_sql

SECTION_STATS_SQL = """
WITH contents AS (
    SELECT 'image_objects' AS table_name, tier AS section, file_bytes AS content FROM image_objects
    UNION ALL SELECT 'satellite_images', date_time::DATE::VARCHAR, encode(image_etag) FROM satellite_images
)
SELECT table_name, section, count(*) AS row_count, sum(octet_length(content))::BIGINT AS content_bytes,
       sum(('0x' || md5(content)[:8])::BIGINT)::BIGINT AS checksum
FROM contents GROUP BY ALL
"""


def create_tiered_store(spark, base_dir):
    return TieredStore.at(
        spark, *(str(base_dir / name) for name in ("fast", "cheap", "catalogue"))
    )


def test_store_build_is_lossless_and_idempotent(spark, data_dir, tmp_path):
    store, (objects_df, catalogue_df) = create_tiered_store(
        spark, tmp_path
    ), read_tables(spark, data_dir, OBJECTS, CATALOGUE)
    store.build(objects_df, catalogue_df)
    section_stats_df = store.build(objects_df, catalogue_df)
    assert (
        diff_results(
            section_stats_df.drop("stored_bytes").toArrow(),
            run_sql(SECTION_STATS_SQL, data_dir),
        )
        == ""
    )
    assert section_stats_df.filter("stored_bytes <= 0").isEmpty()
    assert collect_sorted_tuples(
        store.hot.read(OBJECTS).union(store.cold.read(OBJECTS))
    ) == collect_sorted_tuples(objects_df)
    assert collect_sorted_tuples(
        store.catalogue.read(CATALOGUE).drop("day")
    ) == collect_sorted_tuples(catalogue_df)
    day = section_stats_df.filter("table_name = 'satellite_images'").first().section
    assert {
        uri.split("/")[-2]
        for uri in store.catalogue.read(CATALOGUE, [day]).inputFiles()
    } == {f"day={day}"}


def test_lookup_scans_only_the_tier_for_the_image_date(spark, tmp_path):
    images = [
        ("2024-12-31", "cold", b"old"),
        ("2025-01-01", "hot", b""),
        ("2025-01-02", "cold", b"?"),
        ("x", "", b""),
    ]
    rows = [
        {"object_key": f"sur/ndvi/{day}.tif", "tier": tier, "file_bytes": content}
        for day, tier, content in images
    ]
    store = create_tiered_store(spark, tmp_path)
    days = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 2)]
    section_stats_df = store.build(
        create_dataframe(spark, OBJECTS, rows), create_dataframe(spark, CATALOGUE, [])
    )
    assert collect_sorted_tuples(section_stats_df, "section") == [
        ("",),
        ("cold",),
        ("hot",),
    ]

    [input_file] = fetch_image(store.read_tier, "sur", "ndvi", days[1]).inputFiles()
    assert "/fast/" in input_file
    downloads_df = download_images(
        store.read_tier, "sur", "ndvi", days, str(tmp_path / "out")
    )
    assert collect_sorted_tuples(downloads_df, "image_date", "found") == list(
        zip(days, [True, True, False])
    )
    assert {path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()} == {
        "sur_ndvi_2024-12-31.tif": b"old",
        "sur_ndvi_2025-01-01.tif": b"",
    }


def test_composite_computed_in_chunks_matches_median_on_source_grid(spark):
    daily_pixels = np.random.default_rng(1).choice([0, 0, 0, 10, 20, 30], (4, 7, 9))
    files = [build_geotiff(pixels, 10.0, 2.0, 0.5) for pixels in daily_pixels]
    rows = [
        {"object_key": f"sur/ndvi/2025-01-0{day}.tif", "file_bytes": file}
        for day, file in enumerate(files, 1)
    ]
    rasters_df = decode_rasters(
        parse_image_keys(create_dataframe(spark, OBJECTS, rows))
    )
    masked_pixels = np.where(
        (daily_pixels > 0) | ~daily_pixels.any(axis=0), daily_pixels, np.nan
    )
    expected = np.nanquantile(masked_pixels, 0.5, axis=0, method="lower")
    [(composite,)] = collect_sorted_tuples(
        monthly_composites(rasters_df, band_pixels=5), "file_bytes"
    )
    np.testing.assert_array_equal(
        read_raster(composite), (expected, *read_raster(files[0])[1:])
    )


def test_incremental_build_updates_only_recent_composites_and_reports_unreadable_rasters(
    warehouse,
):
    def write_rasters(pixel_value):
        raster = build_geotiff(np.full((1, 1), pixel_value), 0, 0, 1)
        files = {"2024-12-31": raster, "2025-01-01": raster, "2025-01-02": raster[:-1]}
        rows = [
            {"object_key": f"sur/ndvi/{day}.tif", "tier": "hot", "file_bytes": file}
            for day, file in files.items()
        ]
        populate_warehouse(warehouse, {OBJECTS: rows})

    write_rasters(1)
    image_store.build_composites(warehouse)
    write_rasters(2)
    image_store.build_composites(warehouse, since=date(2025, 1, 20))
    monthly_means = collect_sorted_tuples(
        warehouse.read(COMPOSITES), "month", "mean_value"
    )
    assert monthly_means == [(date(2024, 12, 1), 1.0), (date(2025, 1, 1), 2.0)]
    assert collect_sorted_tuples(warehouse.read(UNREADABLE_RASTERS), "object_key") == [
        ("sur/ndvi/2025-01-02.tif",)
    ]

"""Python reference implementations of plans that SQL can't express. Each returns expected rows for a data directory."""

import hashlib
import io
import json
import math
import re
import statistics
import struct
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta
from itertools import pairwise

import numpy as np

from fieldstream import tables
from fieldstream.models.leaf_models import TYPICAL_COLOURS
from fieldstream.plans.expected import expand_sql_fragments
from tests.support.builders import at, read_table_rows
from tests.support.comparison import run_sql


def run_query(data_dir: str, query: str) -> list[dict]:
    return run_sql(expand_sql_fragments(query), data_dir).to_pylist()


def group_by(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def _md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def _try_parse_json(text: str | None) -> object:
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def _read_archive_members(
    archive: bytes,
) -> list[tuple[str, date | None, bytes]] | None:
    def parse_date(name: str) -> date | None:
        try:
            return (
                date.fromisoformat(name[:8])
                if re.fullmatch(r"\d{8}", name.split(".")[0])
                else None
            )
        except ValueError:
            return None

    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive))
        return [
            (member.filename, parse_date(member.filename), zip_file.read(member))
            for member in zip_file.infolist()
        ]
    except zipfile.BadZipFile:
        return None


def _read_downloads(data_dir: str) -> list[dict]:
    return run_query(
        data_dir,
        "FROM landed_payloads WHERE kind = 'download' AND zip_bytes IS NOT NULL ORDER BY payload_id",
    )


def archive_member_listing(data_dir: str) -> Iterator[tuple]:
    for download in _read_downloads(data_dir):
        members = _read_archive_members(download["zip_bytes"])
        if members is None:
            yield download["payload_id"], 0, None, None, None, None, "bad_archive"
        for position, (name, day, content) in enumerate(members or [], start=1):
            checksum = hashlib.md5(content).hexdigest()
            yield download["payload_id"], position, name, day, len(content), checksum, (
                "ok" if day else "bad_name"
            )


def _load(
    data_dir: str, catalogue: dict, start: date, end: date, landed_by: date = date.max
) -> Iterator[tuple]:
    known_products = {
        (row["area_id"], row["product_id"])
        for row in read_table_rows(data_dir, tables.PRODUCTS)
    }
    downloads = group_by(
        _read_downloads(data_dir), lambda row: (row["area_id"], row["product_name"])
    )
    items = run_query(
        data_dir,
        "WITH $vendor FROM work_items WHERE area_name IS NOT NULL AND product_name IS NOT NULL",
    )
    checksums_by_image = defaultdict(list)
    uploads = defaultdict(list)
    for item in items:
        for download in downloads[item["area_id"], item["product_name"]]:
            body = _try_parse_json(download["body"])
            has_link = (
                download["status"] == 200
                and isinstance(body, dict)
                and body.get("download_link") is not None
            )
            if has_link and download["landed_at"].date() <= landed_by:
                for position, (_, day, content) in enumerate(
                    _read_archive_members(download["zip_bytes"]) or []
                ):
                    if day and start <= day <= end:
                        object_key = (
                            f"{item['area_name']}/{item['product_name']}/{day}.tif"
                        )
                        checksum = _md5(content)
                        checksums_by_image[
                            (item["area_id"], item["product_id"]), day, object_key
                        ].append(checksum)
                        uploads[object_key].append(
                            (download["payload_id"], position, checksum)
                        )
    for (product_key, day, object_key), checksums in checksums_by_image.items():
        key = (*product_key, at(f"{day} 00:00"))
        outcome = (
            "known"
            if key in catalogue
            else "inserted" if product_key in known_products else "unlisted"
        )
        if outcome == "inserted":
            catalogue[key] = checksums[0]
        tier = "cold" if day.year < 2025 else "hot"
        yield *product_key, day, object_key, tier, max(uploads[object_key])[
            -1
        ], outcome, catalogue.get(key)


def _read_catalogue(data_dir: str) -> dict:
    rows = read_table_rows(data_dir, tables.CATALOGUE)
    return {
        (row["area_id"], row["product_id"], row["date_time"]): row["image_etag"].strip(
            '"'
        )
        for row in rows
    }


def load_images_date_range(data_dir: str) -> Iterator[tuple]:
    return _load(
        data_dir, _read_catalogue(data_dir), date(2024, 12, 21), date(2025, 1, 2)
    )


def load_images_for_area(data_dir: str) -> list[tuple]:
    matching_areas = run_query(
        data_dir,
        "WITH $vendor FROM vendor_areas WHERE active = 'true' AND area_name = 'gran_sulmerú'",
    )
    images = _load(
        data_dir, _read_catalogue(data_dir), date(2024, 12, 30), date(2025, 1, 11)
    )
    return [
        image
        for image in images
        if [image[0]] == [area["area_id"] for area in matching_areas]
    ]


def load_images_last_ten_days(data_dir: str) -> Iterator[tuple]:
    catalogue = _read_catalogue(data_dir)
    for run_date in (
        date(2024, 12, 21),
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 1, 11),
    ):
        images = _load(
            data_dir,
            catalogue,
            run_date - timedelta(days=10),
            run_date,
            landed_by=run_date,
        )
        for product_key, product_images in group_by(
            images, lambda image: image[:2]
        ).items():
            inserted_count = sum(image[6] == "inserted" for image in product_images)
            yield run_date, *product_key, len(product_images), inserted_count, len(
                product_images
            ) - inserted_count


def unusable_payload_listing(data_dir: str) -> Iterator[tuple]:
    readable_ids = {
        row["payload_id"]
        for row in run_query(data_dir, "WITH $entries SELECT payload_id FROM lists")
    }
    for row in read_table_rows(data_dir, tables.PAYLOADS):
        if (
            row["kind"] in ("user", "products", "download", "dates")
            and row["status"] != 200
        ):
            yield row["payload_id"], row["kind"], "failed_request"
        elif row["kind"] == "download" and isinstance(
            _try_parse_json(row["body"]), dict
        ):
            continue
        elif (
            row["kind"] == "download"
            or row["kind"] != "values"
            and row["payload_id"] not in readable_ids
        ):
            yield row["payload_id"], row["kind"], "unreadable"


def parse_polygon_ring(outline: str | None) -> list[list[float]] | None:
    point_pattern = r"-?[\d.]+ -?[\d.]+"
    if not re.fullmatch(
        rf"POLYGON\(\(({point_pattern}, ){{3,}}{point_pattern}\)\)", outline or ""
    ):
        return None
    ring = [
        [float(coordinate) for coordinate in vertex.split()]
        for vertex in outline[9:-2].split(",")
    ]
    return ring if ring[0] == ring[-1] else None


def read_raster(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return a raster's pixels and the longitude and latitude of each pixel centre, or None if it is unreadable."""
    try:
        byte_order, magic, ifd_offset = struct.unpack_from("<2sHI", content)
        [tag_count] = struct.unpack_from("<H", content, ifd_offset)
        tags = dict(
            struct.iter_unpack(
                "<H6xI", content[ifd_offset + 2 : ifd_offset + 2 + 12 * tag_count]
            )
        )
        scale_x, scale_y = struct.unpack_from("<2d", content, tags[33550])
        west, north = struct.unpack_from("<2d", content, tags[33922] + 24)
        pixels = np.frombuffer(
            content, np.uint8, tags[256] * tags[257], tags[273]
        ).reshape(tags[257], tags[256])
    except (struct.error, KeyError, ValueError):
        return None
    rows, columns = np.indices(pixels.shape) + 0.5
    return (
        (pixels, west + columns * scale_x, north - rows * scale_y)
        if (byte_order, magic) == (b"II", 42)
        else None
    )


def is_strictly_inside(
    ring: list[list[float]], x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    odd_crossings = np.zeros(x.shape, bool)
    on_edge = np.zeros(x.shape, bool)
    for (x1, y1), (x2, y2) in pairwise(ring):
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        on_edge |= (
            (cross_product == 0)
            & ((x - x1) * (x - x2) <= 0)
            & ((y - y1) * (y - y2) <= 0)
        )
        odd_crossings ^= ((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1))
    return odd_crossings & ~on_edge


def compute_parcel_masks(
    data_dir: str,
) -> Iterator[tuple[dict, np.ndarray, dict[int, np.ndarray]]]:
    """Yield (object row, pixels, pixel masks by parcel ID) for each readable raster with pixels inside a parcel."""
    parcels_by_area = group_by(
        run_query(data_dir, "FROM parcels JOIN areas USING (area_id) WHERE active"),
        lambda row: row["area_name"],
    )
    for image in run_query(
        data_dir, "WITH $objects FROM objects WHERE image_date IS NOT NULL"
    ):
        if raster := read_raster(image["file_bytes"]):
            rings = {
                parcel["parcel_id"]: parse_polygon_ring(parcel["outline"])
                for parcel in parcels_by_area[image["area_name"]]
            }
            masks = {
                parcel_id: is_strictly_inside(ring, *raster[1:])
                for parcel_id, ring in rings.items()
                if ring
            }
            if masks := {
                parcel_id: mask for parcel_id, mask in masks.items() if mask.any()
            }:
                yield image, raster[0], masks


def clip_rasters_to_parcels(data_dir: str) -> Iterator[tuple]:
    for image, pixels, masks in compute_parcel_masks(data_dir):
        for parcel_id, mask in masks.items():
            clear_pixels = [value for value in pixels[mask].tolist() if value]
            stats = (
                (min(clear_pixels), max(clear_pixels), statistics.fmean(clear_pixels))
                if clear_pixels
                else (None, None, None)
            )
            yield image["object_key"], image["tier"], parcel_id, int(mask.sum()), len(
                clear_pixels
            ), *stats


def monthly_clear_composites(data_dir: str) -> Iterator[tuple]:
    images = run_query(
        data_dir,
        "WITH $objects FROM objects WHERE image_date IS NOT NULL ORDER BY modified_at, tier DESC",
    )
    latest_by_key = {
        image["object_key"]: image
        for image in images
        if read_raster(image["file_bytes"])
    }

    def get_composite_key(image: dict) -> tuple:
        pixels, longitudes, latitudes = read_raster(image["file_bytes"])
        month = image["image_date"].replace(day=1)
        return (
            image["area_name"],
            image["product_name"],
            month,
            pixels.shape,
            longitudes.tobytes(),
            latitudes.tobytes(),
        )

    for (*group_key, (height, width), _, _), daily_images in group_by(
        latest_by_key.values(), get_composite_key
    ).items():
        pixel_stacks = zip(
            *(
                read_raster(image["file_bytes"])[0].ravel().tolist()
                for image in daily_images
            )
        )
        pixels = bytes(
            statistics.median_low(list(filter(None, values)) or [0])
            for values in pixel_stacks
        )
        clear_pixels = list(filter(None, pixels))
        first_date = min(image["image_date"] for image in daily_images)
        mean = statistics.fmean(clear_pixels) if clear_pixels else None
        yield *group_key, first_date, len(daily_images), width, height, len(
            clear_pixels
        ), mean, _md5(pixels)


def monitor_leaf_uploads(data_dir: str) -> Iterator[tuple]:
    uploads = [
        {**row, "finding": finding or "unreadable", "confidence": confidence}
        for row, (_, _, finding, confidence) in zip(
            read_table_rows(data_dir, tables.PHOTOS), score_leaf_photos(data_dir)
        )
    ]
    for (day, finding), rows in group_by(
        uploads, lambda row: (row["uploaded_at"].date(), row["finding"])
    ).items():
        is_readable = finding != "unreadable"
        confirmed_count = sum(
            is_readable and row["diagnosis"] == finding for row in rows
        )
        confidence = (
            statistics.fmean(row["confidence"] for row in rows) if is_readable else None
        )
        yield day, finding, len(rows), confirmed_count, confidence


def score_leaf_photos(data_dir: str) -> Iterator[tuple]:
    for row in read_table_rows(data_dir, tables.PHOTOS):
        match = re.fullmatch(
            rb"P([56])\n([1-9]\d*) ([1-9]\d*)\n255\n(.*)",
            row["file_bytes"] or b"",
            re.DOTALL,
        )
        channels = match and {b"5": 1, b"6": 3}[match[1]]
        if not match or len(match[4]) != int(match[2]) * int(match[3]) * channels:
            yield row["photo_id"], False, None, None
            continue
        pixels = np.array(list(match[4])).reshape(
            int(match[3]), int(match[2]), channels
        )
        rows, columns = (
            [(2 * index + 1) * size // 448 for index in range(224)]
            for size in pixels.shape[:2]
        )
        mean_colour = pixels[np.ix_(rows, columns)].sum(axis=(0, 1)) / (224 * 224 * 255)
        scores = {
            name: math.exp(-100 * ((mean_colour - centroid) ** 2).sum())
            for name, centroid in TYPICAL_COLOURS.items()
        }
        predicted_class = max(scores, key=scores.get)
        yield row["photo_id"], True, predicted_class, scores[predicted_class] / sum(
            scores.values()
        )


def sigma_clip(values: list[float], max_passes: int = 20) -> tuple:
    inliers, passes = values, 0
    while passes < max_passes and len(set(inliers)) > 1:
        mean, threshold = statistics.fmean(inliers), 3 * statistics.stdev(inliers)
        remaining = [value for value in inliers if abs(value - mean) <= threshold]
        if len(remaining) == len(inliers):
            break
        inliers, passes = remaining, passes + 1
    stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
    return (
        passes,
        len(inliers),
        len(values) - len(inliers),
        statistics.fmean(inliers),
        stddev,
    )


def clipped_temperature_baseline(data_dir: str) -> Iterator[tuple]:
    query = """
        SELECT station_id, list(temperature) AS values FROM station_registers WHERE isfinite(temperature) GROUP BY 1
    """
    return (
        (row["station_id"], *sigma_clip(row["values"]))
        for row in run_query(data_dir, query)
    )


def station_climate_groups(data_dir: str) -> list[tuple]:
    stations = run_query(
        data_dir,
        """
        SELECT station_id, [avg(temperature) FILTER (temperature BETWEEN -10 AND 50),
                            avg(relative_humidity) FILTER (relative_humidity BETWEEN 0 AND 100),
                            avg(wind_speed) FILTER (wind_speed BETWEEN 0 AND 150)] AS profile
        FROM station_registers JOIN stations USING (station_id)
        GROUP BY station_id, altitude HAVING list_count(profile) = 3 ORDER BY altitude, station_id
        """,
    )
    features = np.array([station["profile"] for station in stations])
    features = (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
    )
    initial_labels = labels = 4 * np.arange(len(stations)) // len(stations)
    for _ in range(100):
        cluster_ids = np.unique(labels)
        centroids = np.array(
            [features[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
        )
        labels = cluster_ids[
            np.linalg.norm(features[:, np.newaxis] - centroids, axis=2).argmin(axis=1)
        ]
    cluster_sizes = np.bincount(labels)[labels]
    return list(
        zip(
            [station["station_id"] for station in stations],
            initial_labels.tolist(),
            labels.tolist(),
            cluster_sizes.tolist(),
        )
    )


def table_constraint_audit(data_dir: str) -> Iterator[tuple]:
    for table in tables.INPUT_TABLES:
        rows = read_table_rows(data_dir, table)
        distinct_keys = {tuple(row[column] for column in table.key) for row in rows}
        yield table.name, "unique", ", ".join(table.key), len(rows), len(rows) - len(
            distinct_keys
        )
        for column in (*table.key, *table.required):
            yield table.name, "not_null", column, len(rows), sum(
                row[column] is None for row in rows
            )
        for column, max_length in tables.TEXT_LIMITS.get(table, {}).items():
            yield table.name, "max_length", column, len(rows), sum(
                len(row[column] or "") > max_length for row in rows
            )

"""Generate a small, edge-case-heavy test dataset. All data is synthetic, including malformed text and corrupt files."""

import hashlib
import json
import math
import random
from datetime import date, timedelta

import numpy as np

from fieldstream import tables
from fieldstream.models.leaf_models import LEAF_CLASSES
from tests.support.builders import (
    at,
    build_geotiff,
    photo,
    build_polygon_wkt,
    zip_bytes,
)

NAN, INF = math.nan, math.inf
STATION_NAMES = ["Río Alto", 'La "Vega", sur', "#9 \\ norte", " Loma ", "Paso"]
AREA_NAMES = {
    1: "gran_sulmerú",
    2: "el llano",
    3: "el llano",
    4: "a/b",
    5: None,
    6: "..",
    7: "sin_productos",
}
PRODUCT_NAMES = ["ndvi", "ndwi", "50% [x]"]
UNITS = ["U1", "U1", "U2", "u1", "U1 ", None]
VARIETIES = ["QZ-221", "VR-58", "Ñandé 9", "qz-221", "", None]

# Vertices are multiples of 1/8 on a quarter-degree grid, so edges pass exactly through pixel centres.
OUTLINES = [
    build_polygon_wkt((0, 0), (1, 0), (1, 1), (0, 1)),
    build_polygon_wkt((0.125, 0.125), (1.375, 0.125), (1.375, 1.125), (0.125, 1.125)),
    build_polygon_wkt((0, 0), (2, 2), (2, 0), (0, 2)),
    build_polygon_wkt(
        (0.125, 0.125), (1.875, 0.125), (1.875, 1.875), (1.125, 1.125), (0.375, 1.875)
    ),
    build_polygon_wkt(
        (0, 0),
        (2, 0),
        (2, 2),
        (1.375, 2),
        (1.375, 0.625),
        (0.625, 0.625),
        (0.625, 2),
        (0, 2),
    ),
    build_polygon_wkt((0, 2), (0.125, 0.125), (0.875, 0.875), (1.625, 0.125), (2, 2)),
    build_polygon_wkt((-5, -5), (9, -5), (9, 9), (-5, 9)),
    build_polygon_wkt((179.5, 10), (179.875, 10), (179.875, 10.25)),
    build_polygon_wkt((100, -60), (101, -60), (101, -61)),
    build_polygon_wkt((30, 89), (31, 89), (31, 89.5)),
    "POLYGON((0 0, 1 0, 1 1, 0 1))",
    "POLYGON((0 0, 1 1, 0 0))",
    "POLYGON((0 0, 1 x, 1 1, 0 0))",
    "POLYGON((0 0, 2 0, 2 2, 0 0), (1 0.5, 1.5 0.5, 1.5 1, 1 0.5))",
    "POLYGON EMPTY",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[tables.Table, list[dict]]:
    rng = random.Random(seed)
    objects = _generate_objects(rng)
    rows_by_table = {
        tables.STATIONS: _generate_stations(rng),
        tables.READINGS: _generate_readings(rng),
        tables.REPORT_ROWS: _generate_report_rows(rng),
        tables.POLLS: _generate_polls(rng),
        tables.AREAS: [
            {"area_id": area_id, "area_name": name}
            for area_id, name in AREA_NAMES.items()
        ],
        tables.PRODUCTS: [
            {"area_id": area_id, "product_id": product_id, "product_name": name}
            for area_id in (1, 2, 3, 4, 5, 6, 9)
            for product_id, name in enumerate([*PRODUCT_NAMES, None])
            if rng.random() < 0.8
        ],
        tables.CATALOGUE: _generate_catalogue(rng, objects),
        tables.OBJECTS: objects,
        tables.PAYLOADS: _generate_payloads(rng),
        tables.PHOTOS: _generate_photos(rng),
        tables.PARCELS: _generate_parcels(rng),
        tables.FIELD_RECORDS: _records(rng),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _sample_with_edge_cases(
    rng: random.Random, typical: object, *edge_cases: object, share: float = 0.8
) -> object:
    return typical if rng.random() < share else rng.choice(edge_cases)


def _generate_stations(rng: random.Random) -> list[dict]:
    cluster = [
        (round(rng.uniform(0.4, 0.8), 3), round(rng.uniform(0.4, 0.8), 3))
        for _ in range(5)
    ]
    chain = [(3 + 0.17 * i, 5.0) for i in range(12)]
    edge_cases = [
        (10.0, 179.95),
        (10.0, -179.95),
        (89.95, 0.0),
        (89.95, 170.0),
        (91.0, 0.0),
        (0.5, 181.0),
        (NAN, 0.0),
    ]
    coordinates = (
        [cluster[0]] * 3 + cluster[1:] + edge_cases + rng.sample(chain, len(chain))
    )
    return [
        {
            "station_id": station_id,
            "entry_no": 100 - station_id,
            "station_name": STATION_NAMES[station_id % 5] if station_id < 9 else None,
            "latitude": latitude,
            "longitude": longitude,
            "altitude": rng.choice([0, 0, -20, 700, 2400]),
            "stratum": rng.choice(["Costa", "costa", "unknown", None]),
        }
        for station_id, (latitude, longitude) in enumerate(coordinates, start=1)
    ]


def _generate_readings(rng: random.Random) -> list[dict]:
    intervals = [
        timedelta(minutes=minutes)
        for minutes in [15] * 25 + [60, 60, 75, 360, 420, 480]
    ]
    rows = []
    for station_id in [*range(1, 11), 12, 99]:
        starts = [
            "2024-09-30 18:00",
            "2024-10-10 20:00",
            "2024-10-31 22:00",
            "2024-12-01 00:00",
            "2024-12-30 12:00",
        ]
        for start in starts[: 3 if station_id == 4 else 5]:
            timestamp, temperature = at(start), 20.0
            for _ in range({1: 400, 10: 1}.get(station_id, 40)):
                if rng.random() < (0.02 if station_id == 1 else 0.2):
                    temperature = _sample_with_edge_cases(
                        rng,
                        round(rng.gauss(20, 4), 1),
                        None,
                        NAN,
                        INF,
                        -INF,
                        85.0,
                        -10.0,
                        0.0,
                    )
                row = {
                    measure: _sample_with_edge_cases(
                        rng,
                        round(rng.uniform(0, 10), 1),
                        None,
                        NAN,
                        INF,
                        -INF,
                        -1.0,
                        1e4,
                        share=0.9,
                    )
                    for measure in tables.MEASURES
                }
                row["temperature"] = {8: 21.7, 9: None}.get(station_id, temperature)
                row["precipitation"] = _sample_with_edge_cases(
                    rng, 0.0, row["precipitation"], share=0.6
                )
                jitter = timedelta(
                    microseconds=_sample_with_edge_cases(
                        rng, 0, 1, -1, -500_000, share=0.9
                    )
                )
                rows.append(
                    {"station_id": station_id, "date_time": timestamp + jitter, **row}
                )
                timestamp += rng.choice(intervals) / (5 if station_id == 1 else 1)
    return rows


def _generate_report_rows(rng: random.Random) -> list[dict]:
    bad_times = [
        "2024-02-30 10:00",
        "2024-10-01 24:00",
        "2024-10-1 10:00",
        "2024-10-01 10:00:00",
        " 01/10/24 10:00",
    ]
    bad_cells = [
        None,
        "",
        "  ",
        " 7.5 ",
        "7,5",
        "NaN",
        "---",
        "1e999",
        "1d",
        "0x10",
        "\t3",
        "+.5",
        "5.",
        "-1E-2",
        "١٢",
    ]
    rows = []
    for file_name in ["b.csv", "B.csv", "á 1.csv", "_a:[1].csv", "z/y.csv"]:
        for line_no in rng.sample(range(2, 400), 120):
            local_time = at("2024-09-30 10:00") + timedelta(
                minutes=15 * rng.randrange(40)
            )
            time_str = rng.choice(
                [f"{local_time:%Y-%m-%d %H:%M}", f"{local_time:%d/%m/%y %H:%M}"]
            )
            rows.append(
                {
                    "file_name": file_name,
                    "line_no": line_no,
                    "estacion": _sample_with_edge_cases(
                        rng,
                        rng.choice(STATION_NAMES),
                        None,
                        "",
                        "paso",
                        "Río Alto",
                        "a\nb",
                    ),
                    "fecha": _sample_with_edge_cases(
                        rng,
                        time_str,
                        None,
                        "",
                        "Fecha",
                        "29/02/24 23:59",
                        "01/01/99 00:00",
                        *bad_times,
                    ),
                    **{
                        column: _sample_with_edge_cases(
                            rng, "2.5", *bad_cells, share=0.9
                        )
                        for column in tables.REPORT_CELLS
                    },
                }
            )
    return rows


def _generate_json_body(rng: random.Random, document: object) -> str | None:
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return _sample_with_edge_cases(
        rng,
        text,
        None,
        "",
        "null",
        "<html>",
        text[:-1],
        text + " x",
        f"[{text}]",
        "{}",
        "[]",
        share=0.88,
    )


def _drop_random_fields(rng: random.Random, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.96}


def _generate_polls(rng: random.Random) -> list[dict]:
    rows = []
    for poll_id in range(700):
        polled_at = at("2024-12-31 21:00") + timedelta(
            minutes=5 * rng.randrange(72), microseconds=rng.randrange(3)
        )
        measured_at = polled_at - timedelta(
            minutes=polled_at.minute % 15 + _sample_with_edge_cases(rng, 0, 15, 90, -15)
        )
        unpadded = f"{measured_at.day}-{measured_at.month} {measured_at.hour}:{measured_at.minute}"
        raw_timestamp = _sample_with_edge_cases(
            rng,
            f"{measured_at:%d-%m %H:%M}",
            unpadded,
            unpadded,
            None,
            5,
            "29-02 10:00",
            "31-12 24:00",
        )
        readings = {
            name: _sample_with_edge_cases(
                rng,
                rng.choice(["21.4", 3, 0.25, "1e2"]),
                None,
                "",
                "NaN",
                " 1",
                True,
                [1],
                share=0.98,
            )
            for name in [*tables.MEASURES.values(), "bateria"]
        }
        response = {
            "fecha": raw_timestamp,
            "lecturas": _sample_with_edge_cases(
                rng, _drop_random_fields(rng, readings), None, {}, [], "{}", {"x": None}
            ),
        }
        poll = {
            "poll_id": poll_id,
            "station_id": rng.choice([1, 1, 1, 2, 3, 99]),
            "polled_at": polled_at,
            "status": _sample_with_edge_cases(rng, 200, 500, None, share=0.9),
            "body": _generate_json_body(rng, _drop_random_fields(rng, response)),
        }
        rows += [poll] * _sample_with_edge_cases(rng, 1, 2, 5, share=0.9)
    return rows


def _get_image_dates() -> list[date]:
    return [date(2024, 12, day) for day in (10, 11, 20, 21, 30, 31)] + [
        date(2025, 1, day) for day in (1, 2, 3, 11, 12)
    ]


def _generate_objects(rng: random.Random) -> list[dict]:
    keys = [
        f"{area}/{product}/{day}.tif"
        for area in ("gran_sulmerú", "el llano", "a/b", "..")
        for product in PRODUCT_NAMES
        for day in rng.sample(_get_image_dates(), 4)
    ]
    keys += [
        "",
        "x/ndvi/",
        "/ndvi/2024-12-10.tif",
        "x/ndvi/2024-02-30.tif",
        "x/ndvi/2024-12-10.tif\n",
        "x/y/2024-1-1.tif",
    ]
    rows = []
    for key in keys:
        for tier in rng.sample(
            ["hot", "cold", "archive"], _sample_with_edge_cases(rng, 1, 2, 3, share=0.6)
        ):
            width, height = rng.choice([(8, 8), (9, 5), (1, 1)])
            pixels = np.array(
                rng.choices([0, 0, 1, 90, 200, 255], k=width * height)
            ).reshape(height, width)
            raster = build_geotiff(
                pixels * _sample_with_edge_cases(rng, 1, 0),
                rng.choice([0.0, 0.0, 0.5]),
                2.0,
                0.25,
            )
            content = _sample_with_edge_cases(
                rng, raster, b"", raster[:-1], raster[:20], b"not a raster"
            )
            modified_at = at("2025-01-05 00:00") + timedelta(days=rng.randrange(2))
            rows.append(
                {
                    "object_key": key,
                    "tier": tier,
                    "modified_at": modified_at,
                    "file_bytes": content,
                }
            )
    return rows


def _generate_catalogue(rng: random.Random, objects: list[dict]) -> list[dict]:
    checksums = {
        row["object_key"]: hashlib.md5(row["file_bytes"]).hexdigest() for row in objects
    }
    image_times = [at(f"{day} 00:00") for day in _get_image_dates()]
    extra_times = [
        "2024-10-01 00:00",
        "2024-10-01 00:15",
        "2024-10-07 20:30",
        "2024-10-11 01:07:30.5",
        "2024-12-01 00:00",
    ]
    rows = []
    for area_id in (1, 2, 3, 4, 5, 9):
        for product_id, product in enumerate([*PRODUCT_NAMES, None]):
            for timestamp in rng.sample(
                image_times + [at(text) for text in extra_times], 7
            ):
                checksum = checksums.get(
                    f"{AREA_NAMES.get(area_id)}/{product}/{timestamp.date()}.tif",
                    "ab" * 16,
                )
                etag = _sample_with_edge_cases(
                    rng, f'"{checksum}"', checksum.upper(), f'"{checksum}-2"', ""
                )
                rows.append(
                    {
                        "area_id": area_id,
                        "product_id": product_id,
                        "date_time": timestamp,
                        "image_etag": etag,
                    }
                )
    return rows


def _entry(rng: random.Random, kind: str) -> dict:
    def sample_id(max_id: int) -> object:
        value = rng.randint(0, max_id)
        return _sample_with_edge_cases(rng, value, None, str(value), "x", share=0.9)

    def sample_number(typical: float) -> object:
        return _sample_with_edge_cases(
            rng, typical, None, str(typical), "n/d", True, share=0.93
        )

    day = _sample_with_edge_cases(
        rng, str(rng.choice(_get_image_dates()[:4])), None, "2024-02-30", "2024-1-5"
    )
    match kind:
        case "user":
            area_id = sample_id(9)
            name = _sample_with_edge_cases(
                rng, AREA_NAMES.get(area_id, "nueva"), None, "otra", share=0.9
            )
            return {
                "id": area_id,
                "nombre": name,
                "titulo": "T",
                "activo": _sample_with_edge_cases(rng, True, False, False, None),
            }
        case "products":
            return {
                "id": sample_id(4),
                "nombre": rng.choice([*PRODUCT_NAMES, None]),
                "titulo": "T",
            }
        case "dates":
            array_fields = {
                name: rng.choice([None, [], [1.5], [10, None, "30"]])
                for name in ("rangos", "porcentajes")
            }
            return {"id": 1, "fecha": day, "nubes": sample_number(12), **array_fields}
        case "station_list":
            return {
                "station_id": _sample_with_edge_cases(
                    rng, rng.randint(20, 200), None, "300", 301.0, 2**70, share=0.93
                ),
                "name": _sample_with_edge_cases(
                    rng, "ñ" * 256, "n" * 257, None, "", share=0.9
                ),
                "latitude": sample_number(14),
                "longitude": sample_number(-91.5),
                "altitude": sample_number(
                    _sample_with_edge_cases(
                        rng, rng.choice([-7.9, 120.9]), 1e12, share=0.95
                    )
                ),
                "stratum": "Alto",
            }
        case "local_stations":
            points = [
                "POINT(180 -90)",
                " point ( 1e1  .5 ) ",
                "POINT(180.01 0)",
                "POINT(1, 2)",
                "POINT(1 2 3)",
                None,
            ]
            return {
                "identificador": sample_id(3),
                "nombre": " Local ",
                "geometry": rng.choice(points),
            }
        case "parcel_set" | "parcel_batch":
            code = f"P{rng.randrange(12 if kind == 'parcel_set' else 90)}"
            return {
                "id": _sample_with_edge_cases(
                    rng, code, None, "", 7, "c" * 100, "c" * 101, share=0.9
                ),
                "unidad_01": _sample_with_edge_cases(
                    rng, rng.choice(UNITS), "u" * 128, "u" * 129, share=0.95
                ),
                "variedad": _sample_with_edge_cases(
                    rng, rng.choice(VARIETIES), "v" * 50, "v" * 51, share=0.95
                ),
                "area": sample_number(4.5),
                "geometry": rng.choice([OUTLINES[0], OUTLINES[0], OUTLINES[1], None]),
            }
        case "parcel_edits":
            return {
                "unidad_01": rng.choice(UNITS),
                "variedad": rng.choice(VARIETIES),
                "fs": day,
            }
    return {"id": sample_id(60), "cantidad": sample_number(rng.randrange(100))}


def _generate_values_csv(rng: random.Random) -> str:
    def generate_line() -> str:
        fields = [
            _sample_with_edge_cases(
                rng, str(rng.randrange(12)), "", "1.0", " 1", "+1", '"1"', share=0.9
            ),
            _sample_with_edge_cases(
                rng,
                rng.choice(["2024-12-14", "2024-12-15", "2024-12-31"]),
                "2024-12-32",
                "2025-01-01",
                share=0.9,
            ),
            _sample_with_edge_cases(rng, "ndvi", "", "NDVI", '"ndvi', "nd\\vi "),
            rng.choice(["0", "0.25", "0.6", "0.75", "1", "-0.1", "", "nan", " 0.3"]),
        ]
        return ",".join(
            _sample_with_edge_cases(
                rng, fields, fields[:3], [*fields, ""], [], share=0.9
            )
        )

    return rng.choice(["\n", "\r\n"]).join(
        [
            _sample_with_edge_cases(
                rng, "parcela,fecha,producto,valor", generate_line()
            ),
            *(generate_line() for _ in range(40)),
        ]
    )


def _generate_download(rng: random.Random) -> dict:
    names = [
        f"{day:%Y%m%d}.tif"
        for day in rng.choices(_get_image_dates(), k=rng.randrange(6))
    ]
    edge_case_names = [
        "leeme.txt",
        "x/20241230.tif",
        "20241230.v2.tif",
        "20241230",
        "20240230.tif",
        "202412301.tif",
    ]
    members = [
        (
            _sample_with_edge_cases(rng, name, *edge_case_names),
            b"pixels " + rng.randbytes(4),
        )
        for name in names
    ]
    archive = zip_bytes(*members)
    start = date(2024, 12, 20)
    link = _sample_with_edge_cases(
        rng,
        "https://share.example/file/d/a%20b/view",
        None,
        "no slash",
        "/",
        "a//",
        share=0.85,
    )
    return {
        "start_date": _sample_with_edge_cases(rng, start, None, share=0.9),
        "end_date": start + timedelta(days=rng.choice([0, 12, -12, 13, -13])),
        "body": _generate_json_body(rng, {"download_link": link}),
        "zip_bytes": _sample_with_edge_cases(
            rng,
            archive,
            None,
            b"",
            archive[:-9],
            b"damage".join(archive.rsplit(b"pixels", 1)),
        ),
    }


def _generate_payloads(rng: random.Random) -> list[dict]:
    response_counts = {
        "user": 8,
        "products": 24,
        "download": 150,
        "dates": 24,
        "values": 10,
    }
    upload_counts = {
        "station_list": 14,
        "local_stations": 6,
        "parcel_set": 12,
        "parcel_batch": 30,
        "parcel_edits": 14,
    }
    upload_counts |= {"record_updates": 12, "record_deletes": 4}
    kinds = [
        kind
        for kind, count in (response_counts | upload_counts).items()
        for _ in range(count)
    ]
    rows = []
    for payload_id, kind in enumerate(rng.sample(kinds, len(kinds))):
        row = {
            "payload_id": payload_id,
            "kind": kind,
            "landed_at": at(
                rng.choice(
                    [
                        "2024-12-21 23:59:59.9",
                        "2024-12-22 00:00",
                        "2025-01-01 12:00",
                        "2025-01-12 00:00",
                    ]
                )
            ),
            "area_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 8, None]),
            "product_name": rng.choice([*PRODUCT_NAMES, "ndvi", None]),
            "status": (
                _sample_with_edge_cases(rng, 200, 400, 500, None, share=0.85)
                if kind in response_counts
                else None
            ),
        }
        if kind == "download":
            row |= _generate_download(rng)
        elif kind == "values":
            row["body"] = _sample_with_edge_cases(
                rng, _generate_values_csv(rng), None, ""
            )
        else:
            entries = [
                _drop_random_fields(rng, _entry(rng, kind))
                for _ in range(rng.randint(1, 7))
            ]
            row["body"] = _generate_json_body(
                rng, {"areas": entries} if kind == "user" else entries
            )
        rows.append(row)
    main_area = {
        "areas": [
            {"id": 1, "nombre": AREA_NAMES[1], "activo": True},
            {"id": 6, "activo": False},
        ]
    }
    main_products = [
        {"id": product_id, "nombre": name}
        for product_id, name in enumerate([*PRODUCT_NAMES, "x", "ndvi"])
    ]
    for kind, body in (("user", main_area), ("products", main_products)):
        response = {
            "kind": kind,
            "landed_at": at("2025-01-01 00:00"),
            "area_id": 1,
            "status": 200,
            "body": json.dumps(body),
        }
        rows.append({"payload_id": len(rows), **response})
    return rows


def _generate_photos(rng: random.Random) -> list[dict]:
    rows = []
    for photo_id in range(40):
        shape = rng.choice([(12, 25, 3), (1, 1, 3), (13, 14), (230, 3, 3)])
        image_bytes = photo(
            np.frombuffer(rng.randbytes(math.prod(shape)), np.uint8).reshape(shape)
            // rng.randint(1, 3)
        )
        rows.append(
            {
                "photo_id": photo_id,
                "uploaded_at": at(
                    rng.choice(["2024-12-09 23:59:59.9", "2024-12-10 00:00"])
                ),
                "diagnosis": _sample_with_edge_cases(
                    rng, rng.choice(LEAF_CLASSES), None, "hoja sana"
                ),
                "file_bytes": _sample_with_edge_cases(
                    rng,
                    image_bytes,
                    None,
                    b"",
                    image_bytes[:-1],
                    image_bytes + b"\n",
                    b"P6\n0 0\n255\n",
                    b"GIF89a",
                ),
            }
        )
    return rows


def _generate_parcels(rng: random.Random) -> list[dict]:
    return [
        {
            "parcel_id": parcel_id,
            "area_id": rng.choice([1, 1, 1, 2, 3, 6, 8]),
            "code": _sample_with_edge_cases(
                rng, f"P{rng.randrange(12)}", "", 'a,"b"\n'
            ),
            "unit": rng.choice(UNITS),
            "variety": rng.choice(VARIETIES),
            "sown_on": _sample_with_edge_cases(rng, date(2020, 1, 1), None),
            "hectares": rng.choice([1.5, 1.5, 9.0, 0.0, None, NAN, INF]),
            "active": rng.random() < 0.85,
            "station_id": rng.choice([1, 1, 2, 4, 9, 10, 11, 99, None]),
            "outline": _sample_with_edge_cases(
                rng, OUTLINES[parcel_id % len(OUTLINES)], OUTLINES[0], None
            ),
        }
        for parcel_id in range(110)
    ]


def _records(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in range(400):
        record = {
            "record_id": record_id,
            "received_at": at("2025-01-01 00:00"),
            "area_id": rng.choice([1, 1, 2, 7]),
            "parcel_id": _sample_with_edge_cases(
                rng, rng.randrange(14), None, None, 500
            ),
            "unit": rng.choice(UNITS),
            "kind": _sample_with_edge_cases(
                rng,
                rng.choice(["harvest", "harvest", "irrigation", "operation", "lab"]),
                "Harvest",
                "",
                "a/b",
            ),
            "season": rng.choice([2023, 2024, 2025, 2026, None]),
            "record_date": rng.choice(
                [date(2024, 10, 6), date(2024, 10, 7), date(2023, 1, 1), None]
            ),
            "amount": rng.choice([90.0, 130.0, 101.5, 130.01, None, NAN, INF, -INF]),
            "note": rng.choice(
                [
                    None,
                    "",
                    " x ",
                    'say "hi", twice',
                    "two\nlines",
                    "cr\r\nlf",
                    "back\\slash\\",
                    "ñ",
                    '"',
                ]
            ),
        }
        rows += [record] * _sample_with_edge_cases(rng, 1, 2, 4, share=0.9)
    return rows

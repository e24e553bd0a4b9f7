"""Tests for reading report folders. Workbooks are built from raw BIFF records, and corrupt files are synthetic."""

import csv
import random
import struct

import pytest

from fieldstream.sources.reports import (
    read_report_csv,
    read_report_workbooks,
    write_report_csv,
)
from fieldstream.sources.workbooks import read_first_sheet
from fieldstream.tables import REPORT_ROWS
from tests.support.builders import (
    create_dataframe,
    read_table_rows,
    collect_sorted_tuples,
)

HEADER = (
    "Estacion,Fecha,temperatura,radiacion,humedad relativa,precipitacion,velocidad viento,mojadura,"
    "direccion viento,eto,indice calor"
)


def test_csv_rows_keep_file_name_and_line_number(spark, tmp_path):
    lines = [
        "﻿" + HEADER,
        '"La ""Vega"", sur",2024-10-01 00:00, 1 ,2,3,4,5,6,7,8,9',
        "",
        "Corta,01/10/24 00:15",
    ]
    (tmp_path / "día 1+.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "october").mkdir()
    (tmp_path / "october/reordered.csv").write_text(
        "INDICE CALOR,nota,Estacion\n30,x,Otra\n"
    )
    (tmp_path / "notes.txt").write_text("not\na report\n")
    report_rows_df = read_report_csv(spark, tmp_path)
    assert collect_sorted_tuples(
        report_rows_df,
        "file_name",
        "line_no",
        "estacion",
        "fecha",
        "temperatura",
        "indice_calor",
    ) == [
        ("día 1+.csv", 2, 'La "Vega", sur', "2024-10-01 00:00", " 1 ", "9"),
        ("día 1+.csv", 4, "Corta", "01/10/24 00:15", None, None),
        ("notes.txt", 0, None, None, None, None),
        ("october/reordered.csv", 2, "Otra", None, None, "30"),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "\n".join([HEADER, *(f"line {line_no}" for line_no in range(2, 3000))])
        )
    rows = collect_sorted_tuples(
        read_report_csv(spark, tmp_path, block_bytes=4000),
        "file_name",
        "line_no",
        "estacion",
    )
    assert rows == [
        (name, line_no, f"line {line_no}")
        for name in ("a.csv", "b.csv")
        for line_no in range(2, 3000)
    ]


@pytest.mark.parametrize("block_bytes", [7, 200, 1 << 20])
def test_quoted_newlines_do_not_split_rows(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    rows = [
        ["".join(rng.choices('añ,"\n\r ', k=rng.randint(1, 9))) for _ in range(3)]
        for _ in range(300)
    ]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([["Estacion", "Fecha", "eto"], *rows])
    actual = collect_sorted_tuples(
        read_report_csv(spark, tmp_path, block_bytes),
        "line_no",
        "estacion",
        "fecha",
        "eto",
    )
    assert actual == [(line_no, *cells) for line_no, cells in enumerate(rows, 2)]


def test_unbalanced_quote_affects_only_its_own_cell(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Estacion,eto\n"Loma,1\nPaso 5" sur,2\n"Vega",3\n"Alto,4\n'
    )
    actual = collect_sorted_tuples(
        read_report_csv(spark, tmp_path), "line_no", "estacion", "eto"
    )
    assert actual == [
        (2, '"Loma', "1"),
        (3, 'Paso 5" sur', "2"),
        (4, "Vega", "3"),
        (5, '"Alto', "4"),
    ]


def test_extra_columns_are_ignored(spark, tmp_path):
    extra_columns = "".join(f"extra {i}," for i in range(40))
    (tmp_path / "wide.csv").write_text(
        f"{extra_columns}{HEADER},temperatura\n{extra_columns}Loma,hoy,1,2,3,4,5,6,7,8,9,10\n"
    )
    assert collect_sorted_tuples(read_report_csv(spark, tmp_path)) == [
        ("wide.csv", 2, "Loma", "hoy", *"123456789", None)
    ]


def test_every_file_is_parsed_or_reported_as_error(spark, tmp_path):
    for name in ("UP.CSV", "_u.csv", ".hidden.csv", "no extension"):
        (tmp_path / name).write_text("Estacion\nLoma\n")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "photo.csv").write_bytes(b"\xff\xd8\0")
    assert collect_sorted_tuples(
        read_report_csv(spark, tmp_path), "file_name", "estacion", "error"
    ) == [
        (".hidden.csv", "Loma", None),
        ("UP.CSV", "Loma", None),
        ("_u.csv", "Loma", None),
        ("empty.csv", None, "the file is empty"),
        ("no extension", "Loma", None),
        ("photo.csv", None, "not a CSV report"),
    ]
    with pytest.raises(FileNotFoundError):
        read_report_csv(spark, tmp_path / "missing")


def test_csv_round_trip_preserves_rows_and_provenance(spark, awkward_dir, tmp_path):
    row_with_newlines = {"file_name": "g\nh", "line_no": 2, "fecha": "cr\r\nlf\r"}
    report_rows_df = create_dataframe(
        spark,
        REPORT_ROWS,
        [*read_table_rows(awkward_dir, REPORT_ROWS), row_with_newlines],
    )
    write_report_csv(report_rows_df, tmp_path / "export")
    assert collect_sorted_tuples(
        read_report_csv(spark, tmp_path / "export").drop("error")
    ) == collect_sorted_tuples(report_rows_df)


def build_biff_record(record_type, data=b""):
    return struct.pack("<HH", record_type, len(data)) + data


def section(*records):
    return (
        build_biff_record(0x0809, bytes(16))
        + b"".join(records)
        + build_biff_record(0x000A)
    )


def text(value):
    return struct.pack("<HB", len(value), 0) + value.encode("latin-1")


def label(row, column, value):
    return build_biff_record(0x0204, struct.pack("<HHH", row, column, 0) + text(value))


def workbook(global_records, cell_records):
    """Build an OLE2 compound file with a FAT, a mini FAT, a directory and the workbook in 64-byte mini sectors."""

    def build_globals_substream(sheet_offset):
        return section(
            *global_records,
            build_biff_record(
                0x0085, struct.pack("<IBBBB1s", sheet_offset, 0, 0, 1, 0, b"S")
            ),
        )

    def pack_sector_ids(*sector_ids):
        return struct.pack("<128i", *sector_ids, *[-1] * (128 - len(sector_ids)))

    stream = build_globals_substream(len(build_globals_substream(0))) + section(
        *cell_records
    )
    header = struct.pack(
        "<8s22xH16xi4xIi4xiI", bytes.fromhex("d0cf11e0a1b11ae1"), 9, 2, 4096, 1, -2, 0
    )
    header += pack_sector_ids(0)[:436]
    directory = b"".join(
        struct.pack("<64s52xiQ", name.encode("utf-16-le"), start_sector, size)
        for name, start_sector, size in (
            ("Root Entry", 3, 4096),
            ("Workbook", 0, len(stream)),
        )
    )
    allocation_tables = pack_sector_ids(
        -3, -2, -2, *range(4, 11), -2
    ) + pack_sector_ids(*range(1, 64), -2)
    return (
        header
        + allocation_tables
        + directory.ljust(512, b"\0")
        + stream.ljust(4096, b"\0")
    )


def build_sample_workbook():
    styles = [
        build_biff_record(0x00E0, struct.pack("<HH", 0, number_format))
        for number_format in (0, 164, 165)
    ]
    formats = [
        build_biff_record(0x041E, b"\xa4\0" + text("dd/mm/yy hh:mm")),
        build_biff_record(0x041E, b"\xa5\0" + text('0.0 "mm"')),
    ]
    rich_text = struct.pack("<HBH", 5, 8, 1) + b"Fecha" + bytes(4)
    shared_strings = build_biff_record(
        0x00FC,
        struct.pack("<II", 2, 2) + rich_text + struct.pack("<HB", 6, 0) + b"R\xedo ",
    )
    continue_record = build_biff_record(0x003C, b"\1" + "Ŋē".encode("utf-16-le"))
    cell_records = [
        label(0, 0, "Estacion"),
        build_biff_record(0x00FD, struct.pack("<HHHI", 0, 1, 0, 0)),
        label(0, 2, "temperatura"),
        label(0, 3, "humedad relativa"),
        build_biff_record(0x00FD, struct.pack("<HHHI", 1, 0, 0, 1)),
        build_biff_record(0x0203, struct.pack("<HHHd", 1, 1, 1, 45566 + 25 / 96)),
        build_biff_record(
            0x00BD, struct.pack("<HHHiHiH", 1, 2, 2, -137 << 2 | 3, 0, 0x40590000, 3)
        ),
        section(label(1, 0, "part of a chart")),
        build_biff_record(
            0x0006, struct.pack("<HHH", 3, 0, 0) + bytes(6) + b"\xff\xff" + bytes(8)
        ),
        build_biff_record(0x0207, text("Calculada")),
        build_biff_record(0x0006, struct.pack("<HHHd", 3, 2, 0, 2.5) + bytes(8)),
        build_biff_record(0x027E, struct.pack("<HHHi", 3, 3, 0, 70 << 2 | 2)),
    ]
    return workbook([*formats, *styles, shared_strings, continue_record], cell_records)


def test_valid_workbooks_are_parsed_and_invalid_ones_reported(spark, tmp_path):
    (tmp_path / "good.xls").write_bytes(build_sample_workbook())
    (tmp_path / "cut.xls").write_bytes(build_sample_workbook()[:2100])
    (tmp_path / "locked.xls").write_bytes(workbook([build_biff_record(0x002F)], []))
    (tmp_path / "blank.xls").write_bytes(workbook([], []))
    report_rows_df = read_report_workbooks(spark, tmp_path)
    assert collect_sorted_tuples(
        report_rows_df,
        "file_name",
        "line_no",
        "estacion",
        "fecha",
        "temperatura",
        "humedad_relativa",
        "error",
    ) == [
        ("blank.xls", 0, None, None, None, None, "the first sheet is no report"),
        ("cut.xls", 0, None, None, None, None, "the workbook is cut or damaged"),
        ("good.xls", 2, "Río Ŋē", "2024-10-01 06:15", "-1.37", "100", None),
        ("good.xls", 4, "Calculada", None, "2.5", "70", None),
        ("locked.xls", 0, None, None, None, None, "the workbook is encrypted"),
    ]


def test_dates_support_1904_epoch_and_preserve_seconds():
    global_records = [
        build_biff_record(0x0022, b"\1\0"),
        build_biff_record(0x00E0, struct.pack("<HH", 0, 22)),
    ]
    cell_records = [
        build_biff_record(
            0x0203, struct.pack("<HHHd", 0, column, 0, 1.5 + column / 2880)
        )
        for column in (0, 1)
    ]
    assert read_first_sheet(workbook(global_records, cell_records)) == {
        0: {0: "1904-01-02 12:00", 1: "1904-01-02 12:00:30"}
    }


@pytest.mark.parametrize("seed", range(3))
def test_fuzzed_workbook_parses_or_raises_value_error(seed):
    rng = random.Random(seed)
    original = build_sample_workbook()
    for _ in range(2000):
        corrupted = bytearray(original)
        for _ in range(6):
            corrupted[rng.randrange(2600)] = rng.choice([0, 1, 255, rng.randrange(256)])
        try:
            assert isinstance(read_first_sheet(bytes(corrupted)), dict)
        except ValueError:
            continue

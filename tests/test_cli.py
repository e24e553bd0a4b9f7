import json
import re
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from fieldstream.cli import COMMANDS, PLANS, build_parser, main
from fieldstream.tables import READINGS
from tests.support.builders import at, collect_sorted_tuples, write_data_dir


@pytest.mark.parametrize(("mode", "names"), [("job", COMMANDS), ("plan", PLANS)])
def test_every_command_has_help(capsys, mode, names):
    parser = build_parser()
    for name, function in names.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([mode, name.replace("_", "-"), "--help"])
        assert function.__doc__.split()[0] in capsys.readouterr().out


def test_docs_list_every_plan():
    text = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `([a-z-]+)`", text, re.MULTILINE) == [
        name.replace("_", "-") for name in PLANS
    ]


def test_options_are_parsed_using_parameter_types():
    options = build_parser().parse_args(
        "job render-images w --folder f --start 2025-01-01 --parcel-ids 3 4".split()
    )
    assert (options.start, options.end, options.parcel_ids) == (
        date(2025, 1, 1),
        None,
        [3, 4],
    )


def test_builds_warehouse_from_input_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    station = {
        "station_id": 7,
        "name": "Loma",
        "latitude": 14,
        "longitude": -91,
        "altitude": 5,
    }
    (input_dir / "stations.json").write_text(json.dumps([station]))
    (input_dir / "october.csv").write_text(
        "Estacion,Fecha,temperatura\nLoma,2024-10-01 00:00,13.7\n"
    )
    main(["job", "load-stations", warehouse_dir, "--folder", str(input_dir)])
    main(
        [
            "job",
            "load-reports",
            warehouse_dir,
            "--folder",
            str(input_dir),
            "--time-zone",
            "UTC",
        ]
    )
    main(
        [
            "job",
            "show",
            warehouse_dir,
            "--table",
            "station_registers",
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_dir), "station_id", "date_time", "temperature"
    ) == [(7, at("2024-10-01 00:00"), 13.7)]


def test_last_day_window_is_relative_to_current_time(spark, tmp_path):
    now = datetime.now(UTC)
    rows = [
        {"station_id": hours, "date_time": now - timedelta(hours=hours)}
        for hours in (1, 25)
    ]
    hourly_df = PLANS["hourly_temperature_last_day"](
        spark, write_data_dir(tmp_path, {READINGS: rows})
    )
    assert collect_sorted_tuples(hourly_df, "station_id") == [(1,)]


def test_plan_command_prints_result(spark, awkward_dir, capsys):
    main(["plan", "area-product-documents", awkward_dir, "--area-id", "7"])
    assert "sin_productos" in capsys.readouterr().out


@pytest.mark.parametrize(
    "script",
    [
        """
        load-local-stations --landing {data}
        build-daily-summary
        live-ingest --landing {data} --once --files-per-batch 1
        stream --job rain-events --landing {data} --once
        export-quarantine --folder {out}/quarantine
        merge-corrections --folder {out}/quarantine
        delete-retired-stations --silent-since 2024-12-01
        compact --table stations
        forecast-temperature --cutoff 2024-12-31
        fill-humidity --cutoff 2024-12-21
        """,
        """
        refresh-areas --landing {data}
        load-images --landing {data} --start 2024-12-30 --end 2025-01-02 --area-name gran_sulmerú
        load-recent-images --landing {data} --run-date 2025-01-01
        delete-inactive-areas --landing {data}
        retier-images --partition-year 2025
        export-files --folder {out}/files
        import-buckets --hot {out}/files/hot --cold {out}/files/cold
        export-archives --folder {out}/zips --tier hot
        render-images --folder {out}/pictures --product-name ndvi
        fetch-image --area-name gran_sulmerú --product-name ndvi --day 2025-01-01 --folder {out}/one
        build-tiered-store --hot {out}/hot --cold {out}/cold --catalogue {out}/catalogue
        build-composites --since 2025-01-01
        clip-rasters
        """,
        """
        add-parcels --landing {data}
        edit-parcels --landing {data}
        sync-parcels --landing {data}
        fan-out-records --landing {data}
        load-records --landing {data}
        edit-records --landing {data}
        estimate-yields --season 2025
        train-leaf-model --cutoff 2024-12-10 --model {out}/model.json
        monitor-photos --landing {data} --model {out}/model.json --once
        score-photos --folder {out}/photos --model {out}/model.json
        """,
    ],
    ids=["weather", "imagery", "farms"],
)
def test_job_pipeline_runs_end_to_end(spark, awkward_dir, tmp_path, script):
    (tmp_path / "photos").mkdir()
    (tmp_path / "photos/1.ppm").write_bytes(b"P5\n1 1\n255\nx")
    lines = ["init --data {data}", *script.strip().splitlines()]
    for step, line in enumerate(lines, start=1):
        command, *options = [
            token.format(data=awkward_dir, out=tmp_path) for token in line.split()
        ]
        main(
            [
                "job",
                command,
                str(tmp_path / "warehouse"),
                *options,
                "--output",
                str(tmp_path / f"result-{step}"),
            ]
        )
    assert not spark.read.parquet(str(tmp_path / f"result-{len(lines)}")).isEmpty()

"""Test that streaming jobs produce the same final tables regardless of micro-batch boundaries and restarts."""

import json
import time
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldstream import tables
from fieldstream.operators.polls import polls_to_messages, validate_messages
from fieldstream.operators.rollups import with_mean_temperature
from fieldstream.plans.expected import load_expected_sql
from fieldstream.sources.data_folder import stream_table
from fieldstream.sources.shared_folder import SharedFolder
from fieldstream.streaming import alerts, ingest, leaf_uploads, summaries
from fieldstream.streaming.runner import start_stream
from fieldstream.tables import POLLS, READINGS
from tests.support import brute_force
from tests.support.builders import (
    create_arrow_table,
    at,
    populate_warehouse,
    create_dataframe,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.support.comparison import diff_results, diff_against_rows, run_sql
from tests.support.physical import is_cache_materialized


class LandingZone:
    """A streaming source directory that receives a table's rows one Parquet file at a time."""

    def __init__(self, spark, folder: Path, table):
        self.table = table
        self.folder = folder / f"{table.name}.parquet"
        self.folder.mkdir()
        self.stream = stream_table(spark, str(folder), table)

    def add(self, rows):
        staging_path = self.folder / "_draft"
        pq.write_table(create_arrow_table(self.table, rows), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


def split_into_three_batches(rows):
    return [
        rows[start:end]
        for start, end in pairwise([0, len(rows) // 7, len(rows) // 2, len(rows)])
    ]


def assert_matches_plan(df, plan_name, data_dir):
    expected = run_sql(load_expected_sql()[plan_name], data_dir)
    assert diff_results(df.select(expected.column_names).toArrow(), expected) == ""


def roll_back_checkpoints(warehouse_dir: Path):
    """Delete each stream's latest checkpoint commit to simulate a crash right after the warehouse commit."""
    for commits_dir in warehouse_dir.glob("_streams/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def poll(poll_id, polled_at, reading_time, **measures):
    body = json.dumps(
        {"fecha": reading_time, "lecturas": measures or {"temperatura": "20.5"}}
    )
    return {
        "poll_id": poll_id,
        "station_id": 1,
        "polled_at": at(polled_at),
        "status": 200,
        "body": body,
    }


def make_reading(station_id, time_of_day, **measures):
    return {
        "station_id": station_id,
        "date_time": at(f"2024-10-01 {time_of_day}"),
        **measures,
    }


@pytest.fixture
def polls_in_order(awkward_dir):
    return sorted(
        read_table_rows(awkward_dir, POLLS),
        key=lambda row: (row["polled_at"], row["poll_id"]),
    )


def test_live_ingest_resumes_with_the_same_result(
    spark, awkward_dir, copy, polls_in_order, tmp_path
):
    landing = LandingZone(spark, tmp_path, POLLS)
    for batch_index, batch in enumerate(split_into_three_batches(polls_in_order)):
        landing.add(batch + polls_in_order[:20])
        ingest.run_live_ingest(landing.stream, copy, interval_seconds=None)
        if batch_index == 0:
            roll_back_checkpoints(tmp_path / "copy")
    assert_matches_plan(
        ingest.get_station_queue(copy).read(), "publish_new_readings", awkward_dir
    )
    assert_matches_plan(
        ingest.read_ingested_readings(copy), "live_station_ingest", awkward_dir
    )
    assert collect_sorted_tuples(
        copy.read(tables.DEAD_LETTERS).select("reason").distinct()
    ) == [
        ("bad_measure",),
        ("unknown_station",),
    ]


def test_redelivery_is_idempotent_for_readings_and_dead_letters(
    spark, awkward_dir, copy, polls_in_order, tmp_path
):
    landing = LandingZone(spark, tmp_path, POLLS)
    for batch in (polls_in_order[:300], polls_in_order):
        landing.add(batch)
        ingest.start_consumer(
            polls_to_messages(landing.stream), copy
        ).awaitTermination()
    assert_matches_plan(
        ingest.read_ingested_readings(copy), "consume_station_messages", awkward_dir
    )
    assert_matches_plan(
        copy.read(tables.DEAD_LETTERS), "stream_dead_letters", awkward_dir
    )


def test_readings_and_dead_letters_share_one_cached_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    def spy_keep_dead_letters(
        transaction, validated_df, original=ingest._keep_dead_letters
    ):
        cache_states.append(is_cache_materialized(validated_df))
        original(transaction, validated_df)

    cache_states = []
    landing = LandingZone(spark, tmp_path, POLLS)
    monkeypatch.setattr(ingest, "_keep_dead_letters", spy_keep_dead_letters)
    populate_warehouse(warehouse, {tables.STATIONS: [{"station_id": 1}]})
    # Synthetic input: a duplicated message, one with a null body and one with an empty body.
    valid_poll = poll(1, "2025-01-01 00:05", "31-12 23:45")
    null_body_poll = valid_poll | {"poll_id": 2, "body": None}
    empty_body_poll = valid_poll | {"poll_id": 3, "body": ""}
    for batch in ([valid_poll, valid_poll, null_body_poll], [empty_body_poll]):
        landing.add(batch)
        ingest.start_consumer(
            polls_to_messages(landing.stream), warehouse
        ).awaitTermination()
    assert collect_sorted_tuples(
        ingest.read_ingested_readings(warehouse), "poll_id", "temperature"
    ) == [(1, 20.5)]
    assert collect_sorted_tuples(
        warehouse.read(tables.DEAD_LETTERS), "poll_id", "reason"
    ) == [(2, "bad_json"), (3, "bad_json")]
    assert cache_states == [True, True]


def test_dead_letter_audit_resumes_without_duplicates(
    spark, awkward_dir, copy, polls_in_order, tmp_path
):
    landing = LandingZone(spark, tmp_path, POLLS)
    for batch in (polls_in_order[:300], polls_in_order[200:]):
        landing.add(batch)
        ingest.start_dead_letter_audit(
            polls_to_messages(landing.stream), copy
        ).awaitTermination()
    assert_matches_plan(
        copy.read(tables.DEAD_LETTERS), "stream_dead_letters", awkward_dir
    )


def test_heartbeat_is_monotonic_with_out_of_order_batches(
    spark, awkward_dir, copy, polls_in_order, tmp_path
):
    landing = LandingZone(spark, tmp_path, POLLS)
    for batch in reversed(split_into_three_batches(polls_in_order)):
        landing.add(batch)
        ingest.start_heartbeat(landing.stream, copy).awaitTermination()
    assert_matches_plan(
        copy.read(tables.STATION_STATUS), "stream_station_heartbeat", awkward_dir
    )


@pytest.mark.parametrize(
    ("start", "table", "plan_name", "needs_order"),
    [
        (
            summaries.start_hourly_temperature,
            tables.CLOSED_HOURS,
            "stream_hourly_temperature",
            True,
        ),
        (
            summaries.start_daily_summary,
            tables.LIVE_DAILY_SUMMARY,
            "stream_daily_summary",
            False,
        ),
        (
            summaries.start_weekly_precipitation,
            tables.LIVE_WEEKLY_RAIN,
            "stream_weekly_precipitation",
            False,
        ),
        (alerts.start_outage_alerts, tables.OUTAGES, "stream_station_outages", True),
        (alerts.start_rain_events, tables.RAIN_EVENTS, "stream_rain_events", True),
    ],
)
def test_reading_streams_resume_with_the_same_result(
    spark, awkward_dir, copy, tmp_path, start, table, plan_name, needs_order
):
    readings = read_table_rows(awkward_dir, READINGS)
    landing = LandingZone(spark, tmp_path, READINGS)
    if needs_order:
        readings.sort(key=lambda row: row["date_time"])
    for batch_index, batch in enumerate(split_into_three_batches(readings)):
        landing.add(batch)
        start(landing.stream, copy).awaitTermination()
        if batch_index == 0:
            roll_back_checkpoints(tmp_path / "copy")
    result_df = copy.read(table)
    assert_matches_plan(
        (
            with_mean_temperature(result_df)
            if table == tables.LIVE_DAILY_SUMMARY
            else result_df
        ),
        plan_name,
        awkward_dir,
    )


def test_publisher_delivers_exactly_once_after_mid_batch_crash(
    spark, warehouse, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is unreachable")

    landing = LandingZone(spark, tmp_path, POLLS)
    landing.add([poll(1, "2025-01-01 00:05", "31-12 23:45")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="unreachable"
    ):
        patch.setattr(SharedFolder, "create_text", raise_storage_error)
        ingest.start_publisher(landing.stream, warehouse, None).awaitTermination()
    ingest.start_publisher(landing.stream, warehouse, None).awaitTermination()
    landing.add(
        [
            poll(2, "2025-01-01 00:10", "31-12 23:45"),
            poll(3, "2025-01-01 00:15", "01-01 00:00"),
        ]
    )
    ingest.start_publisher(landing.stream, warehouse, None).awaitTermination()

    queued_messages = collect_sorted_tuples(
        ingest.get_station_queue(warehouse).read(), "poll_id", "message"
    )
    assert [poll_id for poll_id, _ in queued_messages] == [1, 3]
    assert json.loads(queued_messages[0][1]) == {
        "fecha": "31-12 23:45",
        "lecturas": {"temperatura": "20.5"},
        "station_id": 1,
    }


def test_publisher_and_consumer_run_concurrently(spark, warehouse, tmp_path):
    populate_warehouse(warehouse, {tables.STATIONS: [{"station_id": 1}]})
    landing = LandingZone(spark, tmp_path, POLLS)
    publisher = ingest.start_publisher(landing.stream, warehouse, interval_seconds=1)
    consumer = ingest.start_consumer(
        ingest.get_station_queue(warehouse).stream(), warehouse, interval_seconds=1
    )
    try:
        for minute in (10, 20):
            landing.add(
                [
                    poll(
                        minute,
                        f"2025-01-01 00:{minute}",
                        f"01-01 00:{minute}",
                        temperatura=minute,
                    )
                ]
            )
            publisher.processAllAvailable()
        deadline = time.monotonic() + 120
        while warehouse.read(READINGS).count() < 2 and time.monotonic() < deadline:
            consumer.awaitTermination(1)
    finally:
        publisher.stop()
        consumer.stop()
    assert collect_sorted_tuples(
        warehouse.read(READINGS), "temperature", "radiation"
    ) == [(10.0, 0.0), (20.0, 0.0)]


def test_backlog_is_rate_limited_and_consumed_batches_are_archived(
    spark, warehouse, tmp_path
):
    queue = ingest.get_station_queue(warehouse)
    batches = []
    for batch_id in range(40):
        queue.publish(spark.sql(f"SELECT {batch_id} AS poll_id"), batch_id)

    def record_batch(_, batch_df):
        batches.append(collect_sorted_tuples(batch_df, "poll_id"))

    start_stream(
        queue.stream(bytes_per_batch=1), warehouse, "reader", record_batch, None
    ).awaitTermination()
    assert sorted(batches) == [[(batch_id,)] for batch_id in range(40)]
    assert len(list((tmp_path / "warehouse/queue/pending").glob("*.json"))) <= 1
    assert queue.read().count() == 40


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (summaries.start_daily_summary, tables.LIVE_DAILY_SUMMARY),
        (summaries.start_weekly_precipitation, tables.LIVE_WEEKLY_RAIN),
        (alerts.start_outage_alerts, tables.OUTAGES),
        (alerts.start_rain_events, tables.RAIN_EVENTS),
    ],
)
def test_files_for_old_periods_are_not_rewritten(
    spark, warehouse, tmp_path, monkeypatch, start, table
):
    monkeypatch.setattr("fieldstream.sources.warehouse.FOLDERS_BEFORE_FOLDING", 2)
    landing = LandingZone(spark, tmp_path, READINGS)
    current_files = set()
    for week in range(5):
        event_time = at("2024-10-01 08:00") + timedelta(weeks=week)
        landing.add([{"station_id": 1, "date_time": event_time, "precipitation": 1.0}])
        start(landing.stream, warehouse).awaitTermination()
        previous_files = current_files
        current_files = set(warehouse.read(table).inputFiles())
        assert previous_files <= current_files
    assert len(current_files) >= 4


def test_leaf_uploads_are_deduplicated_across_batches_and_replays(
    spark, awkward_dir, warehouse, tmp_path
):
    landing = LandingZone(spark, tmp_path, tables.PHOTOS)
    uploads = read_table_rows(awkward_dir, tables.PHOTOS)
    for batch_index, batch in enumerate(split_into_three_batches(uploads)):
        landing.add(batch + uploads[:3])
        leaf_uploads.start_leaf_monitor(landing.stream, warehouse).awaitTermination()
        if batch_index == 0:
            roll_back_checkpoints(tmp_path / "warehouse")
    expected = list(brute_force.monitor_leaf_uploads(awkward_dir))
    assert (
        diff_against_rows(warehouse.read(tables.DAILY_FINDINGS).toArrow(), expected)
        == ""
    )
    assert warehouse.read(tables.LEAF_FINDINGS).count() == len(uploads)


def test_body_must_be_a_single_complete_json_value(spark):
    # Synthetic bodies. The non-empty suffixes are injection attempts against any JSON wrapper used for parsing.
    valid_body = '{"fecha":"31-12 23:45","lecturas":{"temperatura":"20.5","bateria":1,"bateria":2}}'
    suffixes = [
        "",
        '],"closed":true} junk',
        '],"other":[1',
        "}} junk",
        '},"other":{"a":1',
        f',"other":{valid_body}',
    ]
    rows = [
        poll(poll_id, "2025-01-01 00:05", None) | {"body": valid_body + suffix}
        for poll_id, suffix in enumerate(suffixes)
    ]
    validated_df = validate_messages(
        polls_to_messages(create_dataframe(spark, POLLS, rows)),
        create_dataframe(spark, tables.STATIONS, [{"station_id": 1}]),
    )
    assert collect_sorted_tuples(validated_df, "poll_id", "reason", "temperature")[
        0
    ] == (0, None, 20.5)
    assert (
        collect_sorted_tuples(validated_df.filter("poll_id > 0"), "reason")
        == [("bad_json",)] * 5
    )


def test_outage_is_recorded_while_ongoing_and_closed_on_recovery(
    spark, warehouse, tmp_path
):
    landing = LandingZone(spark, tmp_path, READINGS)

    def process_and_collect_outages(*readings):
        landing.add(readings)
        alerts.start_outage_alerts(landing.stream, warehouse).awaitTermination()
        return collect_sorted_tuples(
            warehouse.read(tables.OUTAGES), *tables.OUTAGES.columns
        )

    outage_start = at("2024-10-01 08:00")
    assert (
        process_and_collect_outages(make_reading(1, "08:00"), make_reading(2, "09:00"))
        == []
    )
    assert process_and_collect_outages(make_reading(2, "09:00:00.000001")) == [
        (1, outage_start, None)
    ]
    assert process_and_collect_outages(
        make_reading(1, "09:30"), make_reading(2, "02:00")
    ) == [(1, outage_start, outage_start + timedelta(minutes=90))]


def test_hourly_window_accepts_late_readings_within_two_hour_watermark(
    spark, warehouse, tmp_path
):
    landing = LandingZone(spark, tmp_path, READINGS)

    def process_and_collect_closed_hours(*readings):
        landing.add(readings)
        summaries.start_hourly_temperature(landing.stream, warehouse).awaitTermination()
        return collect_sorted_tuples(warehouse.read(tables.CLOSED_HOURS))

    assert (
        process_and_collect_closed_hours(
            make_reading(1, "08:10", temperature=10.0),
            make_reading(2, "10:59:59.999999"),
        )
        == []
    )
    late_reading = make_reading(1, "08:59:59.999999", temperature=20.0)
    assert process_and_collect_closed_hours(late_reading, make_reading(2, "11:00")) == [
        (1, at("2024-10-01 08:00"), 2, 15.0)
    ]

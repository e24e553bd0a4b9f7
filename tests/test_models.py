"""Evaluate the models on held-out data and check that it does not leak into training."""

import math
import struct

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fieldstream import tables
from fieldstream.jobs import predictions
from fieldstream.models import leaves
from fieldstream.models.forecast import forecast_temperature
from fieldstream.models.harvest import predict_yield
from fieldstream.models.humidity import estimate_humidity
from fieldstream.models.leaf_models import LEAF_CLASSES
from fieldstream.sources.data_folder import read_table, read_tables
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import FIELD_RECORDS, MODEL_SCORES, PARCELS, PHOTOS, READINGS
from tests.support import brute_force
from tests.support.brute_force import run_query
from tests.support.builders import at, populate_warehouse, photo, collect_sorted_tuples
from tests.support.comparison import diff_results, diff_against_rows, run_sql


@pytest.fixture
def large_copy(spark, large_sample_dir):
    return Warehouse.copy_of(spark, large_sample_dir)


def scores(warehouse):
    return dict(collect_sorted_tuples(warehouse.read(MODEL_SCORES), "metric", "score"))


def build_solid_colour_photo(*colour):
    return photo(np.full((3, 2, 3), colour))


def test_photos_are_scored_by_mean_colour(spark, data_dir):
    scored_df = leaves.score_photos(
        read_table(spark, data_dir, PHOTOS).select("photo_id", "file_bytes")
    )
    assert (
        diff_against_rows(
            scored_df.drop("error").toArrow(),
            list(brute_force.score_leaf_photos(data_dir)),
        )
        == ""
    )


def test_score_photo_folder_scores_every_file_with_custom_model(warehouse, inbox):
    for name in ("1.ppm", "7.a.ppm", "7.b.ppm", "_DSC0001.ppm"):
        (inbox / name).write_bytes(build_solid_colour_photo(51, 255, 255))
    # These files are unreadable on purpose.
    for name, content in {
        "1.txt": b"note",
        "2.ppm": build_solid_colour_photo(0, 0, 0)[:-1],
        "3.ppm": b"",
    }.items():
        (inbox / name).write_bytes(content)
    for _ in range(2):
        predictions.score_photo_folder(
            warehouse, str(inbox), lambda batch: batch[:, 0, 0], ["r", "g", "b"]
        )
    stored_rows = collect_sorted_tuples(warehouse.read(tables.LEAF_PREDICTIONS))
    assert stored_rows[:4] == [
        (1, "1.ppm", True, "g", 1.0, None),
        (1, "1.txt", False, None, None, "not a binary PPM or PGM image"),
        (2, "2.ppm", False, None, None, "17 bytes of pixels for a picture of 2 x 3"),
        (3, "3.ppm", False, None, None, "the file is missing or empty"),
    ]
    assert {row[1:4] for row in stored_rows[4:]} == {
        (name, True, "g") for name in ("7.a.ppm", "7.b.ppm", "_DSC0001.ppm")
    }


def test_model_receives_image_batches_from_custom_decoder(spark):
    def decode_grey_level(data):
        return np.full((1, 1, 3), int(data), np.uint8)

    def encode_level_and_batch_size(batch):
        return np.column_stack([batch[:, 0, 0, 0] * 255 + 1000 * len(batch)])

    files = [(level, str(level).encode()) for level in range(9)] + [(9, b"no number")]
    photos_df = spark.createDataFrame(
        files[::-1], "photo_id int, file_bytes binary"
    ).coalesce(1)
    scored_df = leaves.score_photos(
        photos_df, encode_level_and_batch_size, ["leaf"], decode_grey_level
    )
    assert collect_sorted_tuples(scored_df, "photo_id", "confidence") == [
        *((level, 9000.0 + level) for level in range(9)),
        (9, None),
    ]


def build_channel_mean_model():
    """Build an ONNX model that averages over height and width, serialised by hand as protobuf fields."""

    def encode_field(field_number, value):
        if isinstance(value, int):
            return bytes([field_number << 3, value])
        return struct.pack("BB", field_number << 3 | 2, len(value)) + value

    def encode_tensor_info(name):
        return encode_field(1, name) + encode_field(
            2, encode_field(1, encode_field(1, 1))
        )

    attribute_type_tag = b"\xa0\x01"
    axes = (
        encode_field(1, b"axes")
        + encode_field(8, 1)
        + encode_field(8, 2)
        + attribute_type_tag
        + b"\x07"
    )
    keepdims = (
        encode_field(1, b"keepdims") + encode_field(3, 0) + attribute_type_tag + b"\x02"
    )
    node = (
        encode_field(1, b"x")
        + encode_field(2, b"y")
        + encode_field(4, b"ReduceMean")
        + encode_field(5, axes)
        + encode_field(5, keepdims)
    )
    graph = (
        encode_field(1, node)
        + encode_field(2, b"g")
        + encode_field(11, encode_tensor_info(b"x"))
        + encode_field(12, encode_tensor_info(b"y"))
    )
    return (
        encode_field(1, 8)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, 13))
    )


def test_score_photos_supports_onnx_models(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "network.onnx").write_bytes(build_channel_mean_model())
    model, _ = predictions.load_leaf_model(spark, str(tmp_path / "network.onnx"))
    photos_df = spark.createDataFrame(
        [(build_solid_colour_photo(0, 9, 255),)], "file_bytes binary"
    )
    assert collect_sorted_tuples(
        leaves.score_photos(photos_df, model, ["r", "g", "b"]),
        "prediction",
        "confidence",
    ) == [("b", 1.0)]


def test_trained_leaf_model_is_accurate_and_reloadable(spark, large_copy, tmp_path):
    model_path = str(tmp_path / "model.json")
    holdout_df = predictions.train_leaf_model(large_copy, "2024-12-10", model_path)
    labelled_pdf = holdout_df.where(col("diagnosis").isin(*LEAF_CLASSES)).toPandas()
    accuracy = (labelled_pdf.prediction == labelled_pdf.diagnosis).mean()
    assert accuracy >= 0.8
    assert scores(large_copy) == {"accuracy": pytest.approx(accuracy)}
    assert labelled_pdf.confidence.between(0.2, 1).all()

    rescored_df = leaves.score_photos(
        large_copy.read(PHOTOS), *predictions.load_leaf_model(spark, model_path)
    )
    rescored_df = rescored_df.where(
        col("readable") & (col("uploaded_at") >= at("2024-12-10 00:00"))
    )
    assert collect_sorted_tuples(
        rescored_df, *holdout_df.columns
    ) == collect_sorted_tuples(holdout_df)


@pytest.mark.parametrize(
    ("diagnosis", "expected"),
    [("unsure", (None, None)), ("Clororis", ("Clororis", 1.0))],
)
def test_holdout_labels_are_excluded_from_training(
    warehouse, tmp_path, diagnosis, expected
):
    uploads = [(diagnosis, "2024-12-09 23:59"), ("Hoja sana", "2024-12-10 00:00")]
    rows = [
        {
            "diagnosis": label,
            "uploaded_at": at(time),
            "file_bytes": build_solid_colour_photo(1, 2, 3),
        }
        for label, time in uploads
    ]
    populate_warehouse(warehouse, {PHOTOS: rows})
    holdout_df = predictions.train_leaf_model(
        warehouse, "2024-12-10", str(tmp_path / "model.json")
    )
    assert collect_sorted_tuples(holdout_df, "prediction", "confidence") == [expected]


def test_forecast_beats_weekly_mean_baseline(spark, sample_dir):
    warehouse = Warehouse.copy_of(spark, sample_dir)
    forecast_pdf = predictions.forecast_next_day(warehouse, "2024-12-31").toPandas()
    errors = {
        name: (forecast_pdf[f"{name}_temp"] - forecast_pdf.actual_temp).abs().median()
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] <= 0.6 * errors["baseline"]
    assert scores(warehouse) == pytest.approx(
        {f"{name}_median_absolute_error": errors[name] for name in errors}, rel=0.05
    )


def test_forecast_covers_24_hours_per_recently_active_station(spark, data_dir):
    forecast = forecast_temperature(
        read_table(spark, data_dir, READINGS), "2024-12-31"
    ).toArrow()
    expected = run_sql(
        """
        WITH sound AS (SELECT *, date_trunc('hour', date_time) AS hour_start FROM station_registers
                       WHERE temperature BETWEEN -10 AND 50),
        week AS (SELECT station_id, avg(temperature) AS baseline_temp FROM sound
                 WHERE date_time >= '2024-12-24' AND date_time < '2024-12-31' GROUP BY 1),
        hours AS (SELECT *, TIMESTAMPTZ '2024-12-31' + to_hours(unnest(range(24))) AS hour_start FROM week)
        SELECT station_id, hour_start, baseline_temp, avg(temperature) AS actual_temp
        FROM hours LEFT JOIN sound USING (station_id, hour_start) GROUP BY ALL
        """,
        data_dir,
    )
    assert diff_results(forecast.drop_columns("forecast_temp"), expected) == ""
    assert all(map(math.isfinite, forecast["forecast_temp"].to_pylist()))


def test_humidity_imputation_beats_mean_baseline(large_sample_dir, large_copy):
    imputed_pdf = predictions.fill_missing_humidity(large_copy, "2024-12-21").toPandas()
    [training_stats] = run_query(
        large_sample_dir,
        """
        SELECT avg(relative_humidity) AS mean FROM station_registers
        WHERE date_time < '2024-12-21' AND temperature BETWEEN -10 AND 50 AND relative_humidity BETWEEN 0 AND 100
        """,
    )
    valid_pdf = imputed_pdf[imputed_pdf.temperature.between(-10, 50)]
    mae = (valid_pdf.estimated_humidity - valid_pdf.measured_humidity).abs().mean()
    assert (
        mae <= 0.7 * (training_stats["mean"] - valid_pdf.measured_humidity).abs().mean()
    )
    assert scores(large_copy) == {"mean_absolute_error": pytest.approx(mae)}
    assert valid_pdf.relative_humidity.between(0, 100).all()
    flagged_df = large_copy.read(tables.FILLED_READINGS).where("humidity_estimated")
    assert flagged_df.count() == valid_pdf.measured_humidity.isna().sum() > 0


def test_yield_prediction_beats_mean_baseline(large_sample_dir, large_copy):
    estimates_pdf = predictions.estimate_yields(
        large_copy, large_copy.read(FIELD_RECORDS), 2025
    ).toPandas()
    [training_stats] = run_query(
        large_sample_dir,
        "SELECT avg(amount) AS mean FROM field_records WHERE kind = 'harvest' AND season < 2025 AND isfinite(amount)",
    )
    mae = (estimates_pdf.predicted_yield - estimates_pdf.actual_yield).abs().mean()
    assert (
        mae <= 0.7 * (training_stats["mean"] - estimates_pdf.actual_yield).abs().mean()
    )
    assert scores(large_copy) == {"mean_absolute_error": pytest.approx(mae)}


def test_yield_is_predicted_for_every_active_parcel(spark, data_dir):
    estimates = predict_yield(
        *read_tables(spark, data_dir, FIELD_RECORDS, PARCELS), 2025
    ).toArrow()
    expected = run_sql(
        """
        WITH harvests AS (SELECT parcel_id, first(amount ORDER BY record_id) AS amount FROM field_records
                          WHERE kind = 'harvest' AND season = 2025 GROUP BY 1)
        SELECT parcel_id, CASE WHEN isfinite(amount) THEN amount END AS actual_yield
        FROM parcels LEFT JOIN harvests USING (parcel_id) WHERE active
        """,
        data_dir,
    )
    assert diff_results(estimates.drop_columns("predicted_yield"), expected) == ""
    assert all(map(math.isfinite, estimates["predicted_yield"].to_pylist()))


def test_post_cutoff_data_does_not_leak_into_predictions(spark, awkward_dir):
    readings_df, records_df, parcels_df = read_tables(
        spark, awkward_dir, READINGS, FIELD_RECORDS, PARCELS
    )
    is_holdout = col("date_time") >= at("2024-12-31 00:00")

    def perturb_columns(df, condition, *columns):
        return df.withColumns(
            {column: when(condition, 33.0).otherwise(col(column)) for column in columns}
        )

    for predict, original_df, perturbed_df in (
        (
            lambda df: forecast_temperature(df, "2024-12-31").drop("actual_temp"),
            readings_df,
            perturb_columns(readings_df, is_holdout, "temperature"),
        ),
        (
            lambda df: estimate_humidity(df, "2024-12-31").select(
                *READINGS.key, "estimated_humidity"
            ),
            readings_df,
            perturb_columns(readings_df, is_holdout, "relative_humidity", "heat_index"),
        ),
        (
            lambda df: predict_yield(df, parcels_df, 2025).drop("actual_yield"),
            records_df,
            perturb_columns(records_df, col("season") >= 2025, "amount"),
        ),
    ):
        assert (
            diff_results(
                predict(original_df).toArrow(), predict(perturbed_df).toArrow()
            )
            == ""
        )

"""Model training and inference jobs. Each job that trains a model also records its metrics on held-out data."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    current_timestamp,
    lit,
    percentile_approx,
)

from fieldstream.functions.measures import plausible_or_null
from fieldstream.functions.times import TimestampLike, as_utc
from fieldstream.models import leaves
from fieldstream.models.forecast import forecast_temperature
from fieldstream.models.harvest import predict_yield
from fieldstream.models.humidity import estimate_humidity
from fieldstream.models.leaf_models import (
    LEAF_CLASSES,
    LinearLeafModel,
    Model,
    OnnxModel,
    typical_colour_model,
)
from fieldstream.parsing import spread
from fieldstream.scratch import checkpoint_eagerly
from fieldstream.sources.files import read_photo_files
from fieldstream.sources.photos import Decoder, decode_photo
from fieldstream.sources.shared_folder import SharedFolder
from fieldstream.sources.warehouse import Transaction, Warehouse
from fieldstream.tables import (
    FILLED_READINGS,
    LEAF_PREDICTIONS,
    MODEL_SCORES,
    PARCELS,
    PHOTOS,
    READINGS,
)

log = logging.getLogger(__name__)


def _record_scores(
    transaction: Transaction, model: str, predictions: DataFrame, **metrics: Column
) -> None:
    scores = predictions.agg(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    score_rows = scores.unpivot([], list(metrics), "metric", "score").select(
        lit(model).alias("model"),
        current_timestamp().alias("scored_at"),
        "metric",
        "score",
    )
    # Safe to collect: there is only one row per metric.
    for row in transaction.append(MODEL_SCORES, score_rows).collect():
        log.info("%s: %s = %s", model, row.metric, row.score)


def load_leaf_model(spark: SparkSession, path: str) -> tuple[Model, Sequence[str]]:
    """Load a model and its class names from an `.onnx` file or from the JSON file written by training."""
    folder, file_name = SharedFolder.of_file(spark, path)
    if file_name.endswith(".onnx"):
        return OnnxModel(folder.read_bytes(file_name)), LEAF_CLASSES
    model = LinearLeafModel.from_json(folder.read_bytes(file_name).decode())
    return model, model.classes


def score_photo_folder(
    warehouse: Warehouse,
    folder: str,
    model: Model = typical_colour_model,
    classes: Sequence[str] = LEAF_CLASSES,
    decoder: Decoder = decode_photo,
) -> DataFrame:
    """Upsert a prediction or an error for every file in a folder of photos, keyed by path. Returns those rows."""
    scored = leaves.score_photos(
        read_photo_files(warehouse.spark, folder), model, classes, decoder
    )
    with warehouse.transaction() as transaction:
        return transaction.upsert(LEAF_PREDICTIONS, scored)


def train_leaf_model(
    warehouse: Warehouse, cutoff: TimestampLike, model_path: str
) -> DataFrame:
    """Train on the photos uploaded before `cutoff` and save the model. Returns predictions for the later photos."""
    photos = spread(warehouse.read(PHOTOS), *PHOTOS.key)
    before_cutoff = col("uploaded_at") < as_utc(cutoff)
    holdout = photos.filter(~before_cutoff).select(
        "photo_id", "diagnosis", "file_bytes"
    )
    model = leaves.train(photos.filter(before_cutoff))
    if model is None:
        log.warning("no labelled photos before %s, so no model was trained", cutoff)
        null_predictions = {
            "prediction": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return (
            leaves.score_photos(holdout)
            .filter("readable")
            .withColumns(null_predictions)
            .drop("readable", "error")
        )

    folder, file_name = SharedFolder.of_file(warehouse.spark, model_path)
    folder.create_text(file_name, model.to_json())
    scored = checkpoint_eagerly(
        leaves.score_photos(holdout, model, model.classes)
        .filter("readable")
        .drop("readable", "error")
    )
    with warehouse.transaction() as transaction:
        labelled = scored.filter(col("diagnosis").isin(*LEAF_CLASSES))
        accuracy = avg((col("prediction") == col("diagnosis")).cast("int"))
        _record_scores(transaction, "leaf_health", labelled, accuracy=accuracy)
    return scored


def forecast_next_day(warehouse: Warehouse, cutoff: TimestampLike) -> DataFrame:
    """Forecast each station's 24 hourly temperatures from `cutoff`, and evaluate against a weekly mean baseline."""
    with warehouse.transaction() as transaction:
        forecast = checkpoint_eagerly(
            forecast_temperature(transaction.read(READINGS), cutoff)
        )
        errors = {
            name: F.abs(col(f"{name}_temp") - col("actual_temp"))
            for name in ("forecast", "baseline")
        }
        metrics = {
            f"{name}_median_absolute_error": percentile_approx(error, 0.5)
            for name, error in errors.items()
        }
        _record_scores(transaction, "temperature_forecast", forecast, **metrics)
    return forecast


def fill_missing_humidity(warehouse: Warehouse, cutoff: TimestampLike) -> DataFrame:
    """Impute and flag missing or implausible humidity from `cutoff` onwards, writing the readings to a separate table.

    Returns those readings, with both `measured_humidity` and `estimated_humidity`.
    """
    measured = plausible_or_null("relative_humidity")
    estimated = col("estimated_humidity")
    with warehouse.transaction() as transaction:
        imputed = estimate_humidity(transaction.read(READINGS), cutoff).withColumns(
            {
                "measured_humidity": measured,
                "relative_humidity": coalesce(measured, estimated),
                "humidity_estimated": measured.isNull() & estimated.isNotNull(),
            }
        )
        written = transaction.replace(FILLED_READINGS, imputed)
        mae = avg(F.abs(estimated - col("measured_humidity")))
        _record_scores(transaction, "humidity", written, mean_absolute_error=mae)
    return written


def estimate_yields(warehouse: Warehouse, records: DataFrame, season: int) -> DataFrame:
    """Estimate every active parcel's yield for a season, and evaluate on the parcels that are already harvested."""
    with warehouse.transaction() as transaction:
        estimates = checkpoint_eagerly(
            predict_yield(records, transaction.read(PARCELS), season)
        )
        mae = avg(F.abs(col("predicted_yield") - col("actual_yield")))
        _record_scores(transaction, "harvest_yield", estimates, mean_absolute_error=mae)
    return estimates

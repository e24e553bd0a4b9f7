"""Batch inference on leaf photos, and model training on an agronomist's diagnoses."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    col,
    get,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from fieldstream.models.leaf_models import (
    LEAF_CLASSES,
    LinearLeafModel,
    Model,
    colour_features,
    typical_colour_model,
)
from fieldstream.scratch import staged
from fieldstream.sources.photos import Decoder, decode_photo, preprocess_photo

INPUT_SIZE = 224
INFERENCE_BATCH_SIZE = 24


def _run_inference(photos: DataFrame, model: Model, decoder: Decoder) -> DataFrame:
    """Replace `file_bytes` with the model's `scores`, or with an `error` message if the file is unreadable."""

    def score_batch(batch: pa.RecordBatch, image_buffer: np.ndarray) -> pa.RecordBatch:
        errors = []
        for file_bytes in batch["file_bytes"].to_pylist():
            try:
                if not file_bytes:
                    raise ValueError("the file is missing or empty")
                image_buffer[errors.count(None)] = preprocess_photo(
                    decoder(file_bytes), INPUT_SIZE
                )
                errors.append(None)
            except (ValueError, OSError) as error:
                errors.append(str(error))
        decoded_count = errors.count(None)
        results = iter(
            model(image_buffer[:decoded_count]).tolist() if decoded_count else []
        )
        scores = pa.array(
            [next(results) if error is None else None for error in errors],
            pa.list_(pa.float64()),
        )
        scored = batch.drop_columns("file_bytes").append_column("scores", scores)
        return scored.append_column("error", pa.array(errors, pa.string()))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        image_buffer = np.empty((INFERENCE_BATCH_SIZE, INPUT_SIZE, INPUT_SIZE, 3))
        for batch in batches:
            for start in range(0, len(batch), INFERENCE_BATCH_SIZE):
                yield score_batch(
                    batch.slice(start, INFERENCE_BATCH_SIZE), image_buffer
                )

    score_schema = StructType.fromDDL("scores array<double>, error string")
    return photos.mapInArrow(
        score_partition,
        StructType(photos.drop("file_bytes").schema.fields + score_schema.fields),
    )


def score_photos(
    photos: DataFrame,
    model: Model = typical_colour_model,
    classes: Sequence[str] = LEAF_CLASSES,
    decoder: Decoder = decode_photo,
) -> DataFrame:
    """Replace `file_bytes` with the top-scoring class (the first on ties) and its score as `confidence`.

    Unreadable files get an `error` instead of failing the job. The model is sent to each task once and is called
    on batches of images.
    """
    max_score = array_max("scores")
    prediction = when(
        array_size("scores") != len(classes),
        raise_error(f"the model must give {len(classes)} scores per picture"),
    ).otherwise(
        get(lit(list(classes)), array_position("scores", max_score).cast("int") - 1)
    )
    scored = _run_inference(photos, model, decoder)
    return scored.select(
        *photos.drop("file_bytes").columns,
        col("error").isNull().alias("readable"),
        prediction.alias("prediction"),
        max_score.alias("confidence"),
        "error",
    )


def train(
    photos: DataFrame, max_iterations: int = 25, decoder: Decoder = decode_photo
) -> LinearLeafModel | None:
    """Fit a model on the readable photos labelled with one of `LEAF_CLASSES`. Return None if there are none."""
    labelled = photos.filter(col("diagnosis").isin(*LEAF_CLASSES)).select(
        "diagnosis", "file_bytes"
    )
    examples = staged(
        _run_inference(labelled, colour_features, decoder).filter("error IS NULL")
    )
    classes = sorted(
        row.diagnosis for row in examples.select("diagnosis").distinct().collect()
    )
    if len(classes) < 2:
        return LinearLeafModel(classes, [[0.0]], [0.0]) if classes else None
    training = examples.select(
        (array_position(lit(classes), col("diagnosis")) - 1).alias("label"),
        array_to_vector(col("scores")).alias("features"),
    )
    # Some diagnoses are wrong; regularization prevents overfitting to the label noise.
    fitted = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=max_iterations, tol=1e-4
    ).fit(training)
    return LinearLeafModel(
        classes,
        fitted.coefficientMatrix.toArray().tolist(),
        fitted.interceptVector.toArray().tolist(),
    )

"""Quality classifier trained by positive-unlabelled (PU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Web text is an unlabelled mixture of high- and low-quality documents. Given the class prior (the fraction of
positives), the loss on negatives can be estimated without negative labels: it is the loss on the unlabelled data
minus the prior-weighted loss on the trusted positives. The estimate is clamped at zero to prevent overfitting.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, xxhash64

from fieldstream.functions.columns import ColumnOrName
from fieldstream.llm.batches import (
    to_binary_array,
    flatten_bytes,
    offsets_to_segment_ids,
    run_offsets,
    make_sliced_udf,
    sanitize_text,
)
from fieldstream.llm.sampling import sample_documents
from fieldstream.llm.words import Words, window_hashes
from fieldstream.scratch import temporary_stages
from fieldstream.session import run_concurrently

# Byte classes, numbered from 1. All other ASCII symbols and control characters map to class 0.
_BYTE_CLASSES = (
    b" ",
    b"\t\n\v\f\r",
    range(ord("a"), ord("z") + 1),
    range(ord("A"), ord("Z") + 1),
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    range(0x80, 0x100),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTH_EDGES = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 48])
_REPEAT_NGRAM_SIZES = (1, 4)
_NUM_FEATURES = (
    _NUM_BYTE_CLASSES**2 + len(_WORD_LENGTH_EDGES) + 1 + len(_REPEAT_NGRAM_SIZES)
)

_L2_PENALTY = np.append(np.full(_NUM_FEATURES, 1e-3), 0.0)
# Convergence tolerance: training stops when a step's predicted improvement does not exceed this.
_MIN_IMPROVEMENT = 1e-6

# Maps margins to the loss and its first and second derivatives.
_LossFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Maps weights to the positive-class and negative-class risks, each as a flat array of value, gradient and Hessian.
_RiskFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier over text features, with the class prior used to train it."""

    weights: np.ndarray
    bias: float
    prior: float

    def margin(self, text: ColumnOrName = "text") -> Column:
        def compute_margins(texts: pa.Array) -> pa.Array:
            return pa.array(
                (extract_text_features(texts) * self.weights).sum(axis=1) + self.bias
            )

        return make_sliced_udf(lambda: compute_margins, "double")(sanitize_text(text))

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return a score from 0 to 1 (higher is better) based only on the full text. Null is treated as empty."""
        return 1 / (1 + exp(-self.margin(text)))


def fit_quality(
    docs: DataFrame, trusted: DataFrame, max_positives: int = 8_000
) -> QualityModel:
    """Train a quality classifier on `docs`, using the documents whose `doc_id` is in `trusted` as positives.

    At most `max_positives` trusted documents are sampled. All of `docs` form the unlabelled set: their features are
    staged once, and Spark aggregates over them to compute the moments, the class prior and the risk at each step.

    Null texts are treated as empty, long texts are not truncated, and identical feature vectors are not deduplicated.
    Rows with a null id are never trusted. With fewer than two trusted documents (including empty input), every text
    scores 0.5. Other columns are ignored.
    """
    with temporary_stages(docs.sparkSession) as stage:
        positives, features = run_concurrently(
            docs.sparkSession,
            lambda: _collect_features(
                sample_documents(docs, max_positives, trusted), max_positives
            ),
            lambda: stage(docs.select(_packed_features())),
        )
        if len(positives) < 2:
            return QualityModel(np.zeros(_NUM_FEATURES), 0.0, 1.0)
        unlabelled = _UnlabelledFeatures(features)
        positives = unlabelled.standardised(positives)
        prior = _estimate_prior(positives, unlabelled)
        weights = _minimise_risk(_non_negative_risk(prior, positives, unlabelled))
    unscaled_weights = weights[:-1] / unlabelled.scale
    return QualityModel(
        unscaled_weights,
        float(weights[-1] - unscaled_weights @ unlabelled.centre),
        prior,
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return per-text relative frequencies of byte-class bigrams, word lengths and repeated word n-grams.

    The features are language-independent. Frequencies are smoothed towards zero because they are noisy for short texts.
    """
    words = Words(texts)
    text_ids = offsets_to_segment_ids(words.first)
    hashes = words.hashes()
    n_texts = len(texts)

    byte_classes = _BYTE_TO_CLASS[words.data]
    bigrams = byte_classes[:-1] * np.uint8(_NUM_BYTE_CLASSES) + byte_classes[1:]
    spans = pairwise(words.offsets.tolist())
    bigram_counts = [
        np.bincount(
            bigrams[start : max(start, stop - 1)], minlength=_NUM_BYTE_CLASSES**2
        )
        for start, stop in spans
    ]

    n_bins = len(_WORD_LENGTH_EDGES) + 1
    length_bins = text_ids * n_bins + np.searchsorted(
        _WORD_LENGTH_EDGES, words.ends - words.starts
    )
    length_counts = np.bincount(length_bins, minlength=n_texts * n_bins).reshape(
        n_texts, n_bins
    )
    repeat_counts = np.column_stack(
        [
            _count_repeated_ngrams(hashes, text_ids, n, n_texts)
            for n in _REPEAT_NGRAM_SIZES
        ]
    )

    n_bytes = np.diff(words.offsets)[:, None] + 60
    n_words = words.counts[:, None] + 10
    return np.hstack(
        [
            np.sqrt(np.array(bigram_counts) / n_bytes),
            np.sqrt(length_counts / n_words),
            repeat_counts / n_words,
        ]
    )


def _count_repeated_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, ngram_size: int, n_texts: int
) -> np.ndarray:
    """Count the word n-grams in each text that repeat an earlier n-gram in the same text."""
    ngram_hashes = window_hashes(hashes, ngram_size)
    start_text_ids = text_ids[: len(ngram_hashes)]
    keys = np.sort(
        (start_text_ids.view(np.uint64) << 40 | ngram_hashes >> 24)[
            start_text_ids == text_ids[ngram_size - 1 :]
        ]
    )
    key_offsets = run_offsets(keys)
    return np.bincount(
        (keys[key_offsets[:-1]] >> 40).view(np.int64), np.diff(key_offsets) - 1, n_texts
    )


def _packed_features() -> Column:
    def pack_features(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            extract_text_features(texts).astype(np.float32),
            np.arange(len(texts) + 1) * _NUM_FEATURES,
        )

    return make_sliced_udf(lambda: pack_features, "binary")(sanitize_text()).alias(
        "features"
    )


def _unpack_features(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        flatten_bytes(features)[0]
        .view(np.float32)
        .reshape(-1, _NUM_FEATURES)
        .astype(np.float64)
    )


def _collect_features(sample: DataFrame, limit: int) -> np.ndarray:
    features = sample.select("doc_id", _packed_features())
    return _unpack_features(
        features.orderBy(xxhash64("doc_id"), "features")
        .limit(limit)
        .toArrow()["features"]
    )


class _UnlabelledFeatures:
    """Staged features of all documents. Only per-partition sums are collected to the driver."""

    def __init__(self, features: DataFrame):
        self._features = features.coalesce(
            features.sparkSession.sparkContext.defaultParallelism
        )
        centre, mean_squares = self._mean(
            lambda rows: np.hstack([rows, rows**2]).sum(axis=0)
        ).reshape(2, -1)
        scale = np.sqrt(np.maximum(mean_squares - centre**2, 0)) + 0.02
        self.centre, self.scale = centre, scale
        self.standardised = lambda rows: np.column_stack(
            [(rows - centre) / scale, np.ones(len(rows))]
        )

    def mean(self, sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the per-document mean of a vector that `sum_fn` sums over each batch of standardised rows."""
        standardise = self.standardised
        return self._mean(lambda rows: sum_fn(standardise(rows)))

    def _mean(self, sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                np.append(sum_fn(_unpack_features(batch["features"])), len(batch))
                for batch in batches
            )
            if np.ndim(sums):
                yield pa.record_batch({"sums": [sums.tobytes()]})

        sums = sum(
            np.frombuffer(row.sums)
            for row in self._features.mapInArrow(sum_partition, "sums binary").collect()
        )
        return sums[:-1] / sums[-1]


def _estimate_prior(positives: np.ndarray, unlabelled: _UnlabelledFeatures) -> float:
    """Estimate the class prior using best-bin estimation (Garg, Wu, Smola, Balakrishnan and Lipton, 2021).

    Trains a positive-vs-unlabelled classifier on half of the positives. For a margin threshold that almost no
    negative exceeds, the prior is the fraction of unlabelled documents above it divided by the fraction of held-out
    positives above it. Selects the threshold with the lowest upper bound and returns its lower bound, because
    overestimating the prior lets low-quality documents through while a slight underestimate is harmless.
    """
    weights = _minimise_risk(_logistic_risk(positives[::2], unlabelled))
    held_out_margins = np.sort(positives[1::2] @ weights)
    thresholds = (
        np.unique(
            np.quantile(
                held_out_margins,
                [0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5],
                method="lower",
            )
        )
        - 1e-4
    )
    unlabelled_rate = unlabelled.mean(
        lambda rows: (rows @ weights > thresholds[:, None]).sum(axis=1)
    )
    recall = 1 - np.searchsorted(held_out_margins, thresholds) / len(held_out_margins)
    relative_error = 2 * np.sqrt(
        (1 - recall) / recall / len(held_out_margins)
    ) + 1 / len(held_out_margins)
    best = np.argmin(unlabelled_rate / recall * (1 + relative_error))
    return min(
        float(unlabelled_rate[best] / recall[best] / (1 + relative_error[best])), 1.0
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    probs = _sigmoid(margins)
    return np.logaddexp(0, margins), probs, probs * (1 - probs)


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    probs = _sigmoid(margins)
    return probs, probs * (1 - probs), probs * (1 - probs) * (1 - 2 * probs)


def _loss_with_derivatives(
    loss_fn: _LossFn, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the total loss with `rows` labelled negative, its gradient and its Hessian as one flat array."""
    losses, first_derivatives, second_derivatives = loss_fn(rows @ weights)
    return np.concatenate(
        [
            [losses.sum()],
            first_derivatives @ rows,
            (rows.T * second_derivatives @ rows).ravel(),
        ]
    )


def _logistic_risk(positives: np.ndarray, unlabelled: _UnlabelledFeatures) -> _RiskFn:
    return lambda weights: (
        _loss_with_derivatives(_logistic_loss, -positives, weights) / len(positives),
        unlabelled.mean(
            lambda rows: _loss_with_derivatives(_logistic_loss, rows, weights)
        ),
    )


def _non_negative_risk(
    prior: float, positives: np.ndarray, unlabelled: _UnlabelledFeatures
) -> _RiskFn:
    """Build the non-negative PU risk with sigmoid loss. The optimiser clamps the negative-class term at zero."""
    sample_weight = prior / len(positives)
    return lambda weights: (
        sample_weight * _loss_with_derivatives(_sigmoid_loss, -positives, weights),
        unlabelled.mean(
            lambda rows: _loss_with_derivatives(_sigmoid_loss, rows, weights)
        )
        - sample_weight * _loss_with_derivatives(_sigmoid_loss, positives, weights),
    )


def _minimise_risk(risk_fn: _RiskFn) -> np.ndarray:
    """Minimise the risk and return the weights, with the bias as the last element.

    Each risk evaluation is a full pass over the documents, so damped Newton steps are used to keep iterations low.
    """

    def objective(weights: np.ndarray, risks: tuple[np.ndarray, np.ndarray]) -> float:
        return risks[0][0] + max(risks[1][0], 0) + _L2_PENALTY @ weights**2 / 2

    n_params = _NUM_FEATURES + 1
    weights, damping, multiplier = np.zeros(n_params), 0.1, 1.0
    pos_risk, neg_risk = risks = risk_fn(weights)
    while True:
        hessian = (pos_risk + multiplier * neg_risk)[n_params + 1 :].reshape(
            n_params, n_params
        ) + np.diag(_L2_PENALTY)
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        inv_hessian = eigenvectors / (np.abs(eigenvalues) + damping) @ eigenvectors.T
        pos_gradient = pos_risk[1 : n_params + 1] + _L2_PENALTY * weights
        neg_gradient = neg_risk[1 : n_params + 1]
        # Choose the Lagrange multiplier so the step brings the linearised negative-class risk to zero, clipped to [0, 1].
        neg_sensitivity = max(neg_gradient @ inv_hessian @ neg_gradient, 1e-30)
        multiplier = np.clip(
            (neg_risk[0] - neg_gradient @ inv_hessian @ pos_gradient) / neg_sensitivity,
            0,
            1,
        )
        gradient = pos_gradient + multiplier * neg_gradient
        step = -inv_hessian @ gradient
        predicted_improvement = (
            max(neg_risk[0], 0) - multiplier * neg_risk[0] - gradient @ step / 2
        )
        if not predicted_improvement > _MIN_IMPROVEMENT:
            return weights
        trial_risks = risk_fn(weights + step)
        actual_improvement = objective(weights, risks) - objective(
            weights + step, trial_risks
        )
        if actual_improvement > 0:
            weights, risks = weights + step, trial_risks
            pos_risk, neg_risk = risks
        if actual_improvement > predicted_improvement / 2:
            damping /= 5
        elif actual_improvement < predicted_improvement / 10:
            damping = max(4 * damping, 1e-3)

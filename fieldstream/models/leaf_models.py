"""Leaf health models. A model maps an image batch (n x side x side x RGB, scaled to [0, 1]) to n rows of scores."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np

Model = Callable[[np.ndarray], np.ndarray]

# Mean RGB of a typical leaf for each of the five diagnosis classes, in model output order.
TYPICAL_COLOURS = {
    "Chinche salivosa": (0.54, 0.58, 0.37),
    "Clororis": (0.66, 0.68, 0.30),
    "Hoja sana": (0.24, 0.53, 0.22),
    "Roya naranja": (0.41, 0.49, 0.19),
    "Roya purpura": (0.30, 0.42, 0.27),
}
LEAF_CLASSES = tuple(TYPICAL_COLOURS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _mean_colours(pictures: np.ndarray) -> np.ndarray:
    return pictures.mean(axis=1).mean(axis=1)


def typical_colour_model(pictures: np.ndarray) -> np.ndarray:
    """Score images with a nearest-centroid classifier on mean colour. Requires no training."""
    differences = _mean_colours(pictures)[:, np.newaxis] - np.array(
        list(TYPICAL_COLOURS.values())
    )
    return _softmax(-100 * (differences**2).sum(axis=2))


def colour_features(pictures: np.ndarray) -> np.ndarray:
    """Return each image's mean colour and the standard deviation of each channel and pairwise channel difference.

    Diseases appear as spots of a characteristic colour, so the deviations distinguish them regardless of lighting.
    """
    means = _mean_colours(pictures)
    pixels = pictures.reshape(len(pictures), -1, 3)
    second_moments = pixels.transpose(0, 2, 1) @ pixels / pixels.shape[1]
    covariances = second_moments - means[:, :, np.newaxis] * means[:, np.newaxis]
    contrasts = np.array(
        [(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, -1, 0), (1, 0, -1), (0, 1, -1)]
    )
    variances = np.einsum("ci,nij,cj->nc", contrasts, covariances, contrasts)
    return np.hstack([means, np.sqrt(variances.clip(min=0))])


@dataclass(frozen=True)
class LinearLeafModel:
    """A trained multinomial logistic regression on `colour_features`, with one row of weights per class."""

    classes: list[str]
    weights: list[list[float]]
    intercepts: list[float]

    def __call__(self, pictures: np.ndarray) -> np.ndarray:
        weighted_features = colour_features(pictures)[:, np.newaxis] * np.array(
            self.weights
        )
        return _softmax(weighted_features.sum(axis=2) + self.intercepts)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "LinearLeafModel":
        return cls(**json.loads(text))


class OnnxModel:
    """An ONNX neural network with one float input and scores as its first output. Requires `onnxruntime`."""

    def __init__(self, model_bytes: bytes):
        self._network, self._session = model_bytes, None

    def __reduce__(self) -> tuple:
        return OnnxModel, (self._network,)

    def __call__(self, pictures: np.ndarray) -> np.ndarray:
        if self._session is None:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            # Use a single thread because Spark already runs one task per core.
            options.intra_op_num_threads = 1
            self._session = onnxruntime.InferenceSession(self._network, options)
        return self._session.run(
            None, {self._session.get_inputs()[0].name: pictures.astype(np.float32)}
        )[0]

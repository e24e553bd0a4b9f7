"""A support vector machine (SVM) over words, with a subsequence string kernel and Nyström landmarks.

The kernel (Lodhi, Saunders, Shawe-Taylor, Cristianini and Watkins, 2002) counts the three-byte subsequences that two
words share, with a decay for each skipped byte. An inserted character therefore weakens a match without eliminating
it. The Nyström method (Williams and Seeger, 2001) represents a word by its kernel values against a few landmark
words, which reduces the kernel SVM to a linear one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fieldstream.llm.batches import byte_slices, flatten_bytes, offsets_to_segment_ids

GAP_DECAY = 0.6
MAX_GAPS = 3
# Bytes of words per solver block, which bounds the kernel values held in memory.
_BLOCK_BYTES = 16 << 10

# Reserved symbol ids. The ids of the landmarks' bytes start after these.
_OTHER, _WORD_START, _WORD_END = range(3)


@dataclass(frozen=True)
class WordMachine:
    """A fitted SVM, with its sum over the landmarks precomputed as one weight per landmark subsequence."""

    alphabet: np.ndarray
    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, margin: float) -> "WordMachine":
        return cls(
            _build_alphabet(pa.array([], pa.string())),
            np.zeros(0, np.int64),
            np.zeros(0),
            margin,
        )

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value, in time linear in its length and independent of the landmark count."""
        encoded = _EncodedWords(words, self.alphabet)
        weight_lookup = np.zeros(encoded.base**3, np.float32)
        weight_lookup[self.subsequences] = self.weights
        scores = np.zeros(len(encoded.owners), np.float32)
        for weight, in_bounds, keys in encoded.subsequences():
            scores += (
                np.float32(weight)
                * in_bounds
                * sum(weight_lookup.take(key) for key in keys)
            )
        return (
            np.bincount(encoded.owners, scores, len(words)) / encoded.norms + self.bias
        )


def kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the normalised kernel value of each word with each landmark."""
    return _LandmarkFeatures(landmarks).kernel_with(words)


def fit_svm(
    words: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: pa.Array,
    max_iter: int = 30,
) -> WordMachine:
    """Fit an SVM by minimising the squared hinge loss, weighted by `sample_weights`. `labels` must be 1 or -1.

    Each iteration solves least squares for the active set, the words inside the margin (Chapelle, 2007). The normal
    equations are updated block by block with the words that entered or left that set, so the full kernel matrix is
    never materialised.
    """
    basis = _LandmarkFeatures(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.kernel_with(landmarks).astype(np.float64)
    )
    significant = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])
    gram = np.diag([*[1.0] * whitening.shape[1], 1e-6])
    rhs = np.zeros(len(gram))
    prev_active = np.zeros(len(words), bool)
    active = np.ones(len(words), bool)
    for _ in range(max_iter):
        changed = np.flatnonzero(active != prev_active)
        for block in byte_slices(words.take(changed), _BLOCK_BYTES):
            rows = changed[block]
            features = np.column_stack(
                [basis.kernel_with(words.take(rows)) @ whitening, np.ones(len(rows))]
            )
            weighted = features.T * np.where(
                active[rows], sample_weights[rows], -sample_weights[rows]
            )
            gram += weighted @ features
            rhs += weighted @ labels[rows]
        *weights, bias = np.linalg.solve(gram, rhs)
        subsequence_weights = basis.features @ (whitening @ weights).astype(np.float32)
        model = WordMachine(
            basis.alphabet, basis.subsequences, subsequence_weights, float(bias)
        )
        margins = np.concatenate(
            [model.margins(words[block]) for block in byte_slices(words)]
        )
        prev_active, active = active, labels * margins < 1
        if (active == prev_active).all():
            break
    return model


def _build_alphabet(landmarks: pa.Array) -> np.ndarray:
    """Map each byte to a symbol id. Bytes that appear in no landmark can never match, so they share one id."""
    landmark_bytes = np.unique(flatten_bytes(landmarks)[0])
    alphabet = np.full(256, _OTHER, np.int32)
    alphabet[landmark_bytes] = _WORD_END + 1 + np.arange(len(landmark_bytes))
    return alphabet


class _EncodedWords:
    """Words encoded as one flat array of symbol ids, each wrapped in start and end markers."""

    def __init__(self, words: pa.Array, alphabet: np.ndarray):
        data, offsets = flatten_bytes(words)
        markers = np.tile([_WORD_START, _WORD_END], len(words))
        symbols = np.insert(alphabet[data], np.repeat(offsets, 2)[1:-1], markers)
        offsets = offsets + 2 * np.arange(len(offsets))
        self.base = int(max(alphabet.max(), _WORD_END)) + 1
        self.symbols = np.pad(symbols, (0, MAX_GAPS + 2))
        self.owners = offsets_to_segment_ids(offsets)
        self.room = offsets[self.owners + 1] - np.arange(len(symbols))
        # Use the feature vector norm of a word of the same length with no repeated letters. It is much cheaper to
        # compute than the exact norm, and dividing by any function of the word still gives a valid kernel.
        gaps = np.arange(MAX_GAPS + 1)
        n_positions = np.maximum(np.diff(offsets)[:, None] - gaps - 2, 0)
        self.norms = np.sqrt(
            np.maximum(
                (n_positions * (gaps + 1) * GAP_DECAY ** (2 * gaps)).sum(axis=1), 1
            )
        )

    def subsequences(self) -> Iterator[tuple[float, np.ndarray, list[np.ndarray]]]:
        """For each gap count, yield its weight, a mask of valid start positions and each position's subsequence keys."""
        size = len(self.owners)
        first_terms = self.symbols[:size] * self.base**2
        middle_terms = self.symbols * self.base
        for last in range(2, MAX_GAPS + 3):
            outer_terms = first_terms + self.symbols[last : last + size]
            yield GAP_DECAY ** (last - 2), self.room > last, [
                outer_terms + middle_terms[mid : mid + size] for mid in range(1, last)
            ]

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, subsequence key and normalised weight of every occurrence, sorted by word index."""
        occurrences = [
            (
                self.owners[in_bounds],
                key[in_bounds],
                weight / self.norms[self.owners[in_bounds]],
            )
            for weight, in_bounds, keys in self.subsequences()
            for key in keys
        ]
        word_ids, keys, weights = map(np.concatenate, zip(*occurrences))
        order = np.argsort(word_ids, kind="stable")
        return word_ids[order], keys[order], weights[order].astype(np.float32)


class _LandmarkFeatures:
    """The landmark feature matrix, with one column per landmark and one row per distinct landmark subsequence."""

    def __init__(self, landmarks: pa.Array):
        self.alphabet = _build_alphabet(landmarks)
        landmark_ids, keys, weights = _EncodedWords(landmarks, self.alphabet).features()
        self.subsequences, rows = np.unique(keys, return_inverse=True)
        self.features = np.zeros((len(self.subsequences), len(landmarks)), np.float32)
        np.add.at(self.features, (rows, landmark_ids), weights)

    def kernel_with(self, words: pa.Array) -> np.ndarray:
        word_ids, keys, weights = _EncodedWords(words, self.alphabet).features()
        shared = np.isin(keys, self.subsequences)
        rows = np.searchsorted(self.subsequences, keys[shared])
        weights = weights[shared]
        offsets = np.searchsorted(word_ids[shared], np.arange(len(words) + 1))
        kernel = np.empty((len(words), self.features.shape[1]), np.float32)
        for kernel_row, (start, stop) in zip(kernel, pairwise(offsets)):
            kernel_row[:] = weights[start:stop] @ self.features[rows[start:stop]]
        return kernel

"""Vectorised word splitting, and 64-bit hashing of words and word n-grams."""

import numpy as np
import pyarrow as pa
import xxhash

from fieldstream.llm.batches import flatten_bytes

# The odd multipliers of the SplitMix64 generator.
GOLDEN, MIX_ONE, MIX_TWO = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LONG_WORD_BYTES = 48
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_ONE
    values ^= values >> 27
    values *= MIX_TWO
    values ^= values >> 31
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))


def find_mask_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values in `mask`. Runs are split at each offset."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed consecutively across the batch.

    Text `i` has the words `first[i]` up to `first[i + 1]`; word `j` is the bytes `data[starts[j]:ends[j]]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False):
        self.data, self.offsets = flatten_bytes(texts)
        if lower_ascii:
            self.data = self.data | (self.data - np.uint8(ord("A")) < 26).view(
                np.uint8
            ) * np.uint8(32)
        self.starts, self.ends = find_mask_runs(~is_whitespace(self.data), self.offsets)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a hash of each full word. Hashing is vectorised across words, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.view(np.uint64) * GOLDEN
            ^ uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def window_hashes(
    hashes: np.ndarray, length: int, multiplier: np.uint64 = GOLDEN
) -> np.ndarray:
    """Hash every full sliding window of `length` values. Each odd multiplier gives a different hash function."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] * multiplier + hashes[step:])
        covered += step
    return hashes

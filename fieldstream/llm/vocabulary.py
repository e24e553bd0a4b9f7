"""Load pretrained tokenizers and find the points where a text can be split without changing its tokens."""

import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldstream.llm.batches import (
    byte_slices,
    flatten_bytes,
    lengths_to_offsets,
    to_string_array,
)
from fieldstream.llm.words import is_whitespace

# Text is split into fragments one slice of this size at a time.
FRAGMENT_SLICE_BYTES = 6 << 20
# The tokenizer libraries need about 100 times the batch size in memory.
ENCODE_BATCH_BYTES = 4 << 10
# A task clears its cache of encoded fragments once the fragments exceed this size.
FRAGMENT_CACHE_BYTES = 16 << 20

# "before_blank" splits where whitespace begins. "drop_space" splits at a single space and drops it, for tokenizers
# that prepend a space to every text.
SplitMode = Literal["before_blank", "drop_space", "never"]

# Non-ASCII characters that tokenizers treat as whitespace, including SentencePiece's space marker.
_MULTIBYTE_WHITESPACE = [
    chr(code).encode()
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or chr(code) in "᠎▁"
]
_PROBE_TEXT = " It's 12  o'clock ,\tnot\n\n 13 .\r\n   Wait　 ́é ▁ ok \n"


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Resolve a tokenizer file in `directory` (default: TOKENIZER_DIR). An absolute `name` is used as is."""
    return (
        Path(name)
        if os.path.isabs(name)
        else Path(directory or os.environ["TOKENIZER_DIR"], name)
    )


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialised with the tasks so that executors don't need the file."""

    suffix: str
    content: bytes
    cutting: SplitMode

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a `.json` file from the tokenizers library or a `.model` file from the sentencepiece library.

        A split mode is only used if it preserves the ids of whitespace edge cases and of every vocabulary entry,
        which rules out splitting when a token spans two words.
        """
        path = vocabulary_path(name, directory)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        candidates = (
            cls(path.suffix, path.read_bytes(), split_mode)
            for split_mode in get_args(SplitMode)
        )
        return next(
            vocabulary
            for vocabulary in candidates
            if vocabulary.encoder().cuts_safely()
        )

    def encoder(self) -> "Encoder":
        return (
            _TokenizersEncoder if self.suffix == ".json" else _SentencePieceEncoder
        )(self)


class Encoder(ABC):
    """Base class for encoding text without truncation, padding or special tokens such as BOS and EOS."""

    def __init__(self, split_mode: SplitMode, size: int):
        self.cutting, self.size = split_mode, size
        self._known_lengths = _FragmentCache(pa.int64())
        self._known_ids = _FragmentCache(pa.list_(pa.int32()))

    def fragments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at every safe boundary and return the fragments with each text's offset into them.

        A span without whitespace has no safe boundary and is never split, regardless of its length.
        """
        data, offsets = flatten_bytes(texts)
        splits = _find_safe_split_points(data, offsets, self.cutting)
        split_offsets = np.searchsorted(splits, offsets)
        if self.cutting == "drop_space":
            data = np.delete(data, splits)
            offsets = offsets - split_offsets
            splits = splits - np.arange(len(splits))
        return to_string_array(
            data, np.insert(splits, split_offsets, offsets)
        ).dictionary_encode(), split_offsets + np.arange(len(split_offsets))

    def ids(self, fragments: pa.DictionaryArray) -> pa.ListArray:
        """Return the token ids of each fragment."""
        return self._known_ids.recall(fragments, self._ids)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        fragments, offsets = self.fragments(texts)
        return np.diff(
            lengths_to_offsets(
                self._known_lengths.recall(fragments, self._lengths).to_numpy()
            )[offsets]
        )

    def cuts_safely(self) -> bool:
        probe = _PROBE_TEXT + self._all_entries()
        return (
            self.ids(self.fragments(pa.array([probe]))[0]).flatten().to_pylist()
            == self._ids([probe])[0]
        )

    def _lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._ids(texts)))

    @abstractmethod
    def _ids(self, texts: list[str]) -> list[list[int]]: ...

    @abstractmethod
    def _all_entries(self) -> str: ...


class _FragmentCache:
    """A per-task cache of encoding results for recently seen fragments."""

    def __init__(self, value_type: pa.DataType):
        self._known = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def recall(
        self, fragments: pa.DictionaryArray, encode: Callable[[list[str]], list]
    ) -> pa.Array:
        """Return a value for every fragment, encoding only the cache misses, in batches of similar byte size."""
        num_cached = (
            len(self._known) if self._known.nbytes <= FRAGMENT_CACHE_BYTES else 0
        )
        combined = pa.concat_arrays(
            [self._known[:num_cached], fragments.dictionary]
        ).dictionary_encode()
        # Otherwise Arrow would retain the hash table's memory throughout encoding.
        pa.default_memory_pool().release_unused()
        misses = combined.dictionary[num_cached:]
        batches = (
            misses[rows].to_numpy(zero_copy_only=False).tolist()
            for rows in byte_slices(misses, ENCODE_BATCH_BYTES)
        )
        values = [pa.array(encode(batch), self._values.type) for batch in batches]
        self._known, self._values = combined.dictionary, pa.concat_arrays(
            [self._values[:num_cached], *values]
        )
        return self._values.take(combined.indices[num_cached:]).take(fragments.indices)


class _TokenizersEncoder(Encoder):
    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary.content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__(vocabulary.cutting, self._tokenizer.get_vocab_size())

    def _lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _all_entries(self) -> str:
        added_tokens = (
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return self._tokenizer.decode(list(range(self.size))) + "".join(added_tokens)


class _SentencePieceEncoder(Encoder):
    def __init__(self, vocabulary: Vocabulary):
        self._processor = SentencePieceProcessor(model_proto=vocabulary.content)
        super().__init__(vocabulary.cutting, self._processor.get_piece_size())

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def _all_entries(self) -> str:
        return self._processor.decode(list(range(self.size)))


def _find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, split_mode: SplitMode
) -> np.ndarray:
    """Return the positions within texts where ASCII whitespace follows a visible character."""
    is_safe = np.zeros(len(data) + 1, bool)
    is_visible = data > ord(" ")
    if split_mode == "before_blank":
        is_safe[1:-1] = is_visible[:-1] & is_whitespace(data[1:])
    elif split_mode == "drop_space":
        is_safe[1:-2] = is_visible[:-2] & (data[1:-1] == ord(" ")) & is_visible[2:]
        is_safe[offsets - 1] = False
    is_safe[offsets] = False
    after_multibyte = np.flatnonzero(is_safe[1:] & (data >= 0x80)) + 1
    preceding_bytes = sum(
        data[np.maximum(after_multibyte - lag, 0)].astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    whitespace_codes = [int.from_bytes(encoded) for encoded in _MULTIBYTE_WHITESPACE]
    is_safe[
        after_multibyte[
            np.isin(preceding_bytes, whitespace_codes)
            | np.isin(preceding_bytes & 0xFFFF, whitespace_codes)
        ]
    ] = False
    return np.flatnonzero(is_safe)

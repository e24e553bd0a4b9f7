"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

The Viterbi algorithm splits a text into the pieces with the highest sum of log scores. A character that no piece
covers falls back to one id per UTF-8 byte. Texts aren't normalised, so encoding and decoding round-trip exactly.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from fieldstream.functions.columns import ColumnOrName, to_column
from fieldstream.llm.batches import (
    to_binary_array,
    byte_slices,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    make_sliced_udf,
    sanitize_text,
)
from fieldstream.llm.trie import DoubleArrayTrie
from fieldstream.llm.vocabulary import vocabulary_path

# SentencePiece conventions: the marker for a space within a piece, the decoded form of an unknown piece, and the
# penalty subtracted from the lowest piece score to score an unknown character.
SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0

_LATTICE_BYTES = 128 << 10


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model loaded from a `.model` file. It is serialised with the tasks, so executors don't need the file.

    Its methods work row by row without a shuffle. Null is treated as empty, long texts are not truncated, and
    encoding is deterministic. Ties between segmentations go to the one with the longer last piece.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    # The byte-fallback id for each byte value, or the unknown id if the file has no byte pieces.
    fallback_ids: np.ndarray
    fallback_score: float
    # The decoded bytes for each id, plus a final entry for invalid ids.
    surfaces: pa.Array
    # True if no piece spans two words, so each distinct word only needs to be encoded once.
    word_by_word: bool

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "UnigramModel":
        """Load pieces and scores from a model file. The sentencepiece library is only used to parse it.

        BPE models store merge ranks as scores. These are converted to log probabilities using Zipf's law, so the ids
        are valid for that vocabulary but may differ from those that BPE merging would produce.
        """
        processor = SentencePieceProcessor(
            model_file=str(vocabulary_path(name, directory))
        )
        ids = range(processor.get_piece_size())
        surfaces = [_piece_to_bytes(processor, piece_id) for piece_id in ids]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            surfaces[piece_id]: piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        normal_ids = np.array(list(pieces.values()))
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids[np.argsort(-scores[normal_ids], kind="stable")]] = np.log(
                zipf_weights / zipf_weights.sum()
            )
        fallback_ids = np.full(256, processor.unk_id(), np.int32)
        for piece_id in filter(processor.is_byte, ids):
            fallback_ids[surfaces[piece_id][0]] = piece_id
        return cls(
            DoubleArrayTrie.of(pieces),
            scores,
            fallback_ids,
            scores[normal_ids].min() - UNKNOWN_PENALTY,
            pa.array([*surfaces, UNKNOWN_SURFACE.encode()]),
            not any(b" " in surface.lstrip(b" ") for surface in pieces),
        )

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode text as token ids, without BOS or EOS tokens. Empty text yields an empty array."""
        return make_sliced_udf(lambda: self.encode_batch, "array<int>")(
            sanitize_text(text)
        )

    def decode(self, ids: ColumnOrName = "ids") -> Column:
        """Decode ids to text. Control ids are dropped, unknown ids become ⁇, and invalid UTF-8 becomes U+FFFD."""
        return make_sliced_udf(lambda: self.decode_batch, "string")(
            to_column(ids).cast("array<int>")
        )

    def encode_checked(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of a text's `ids` and whether they decode back to it (`round_trips`), using a single UDF."""

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(self.decode_batch(ids), texts)], ["ids", "round_trips"]
            )

        return make_sliced_udf(
            lambda: encode_and_verify, "ids array<int>, round_trips boolean"
        )(sanitize_text(text))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        non_empty = np.diff(offsets) > 0
        # Prepend a space so the first word is tokenized the same way as in any other position.
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            self.word_by_word & (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        chunks = [
            self._viterbi(words.dictionary[rows])
            for rows in byte_slices(words.dictionary, _LATTICE_BYTES)
        ]
        ids = (
            pa.chunked_array(chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        piece_ids = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().view(np.uint32),
            len(self.surfaces) - 1,
        )
        data, offsets = flatten_bytes(self.surfaces.take(piece_ids))
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [
                text.removeprefix(b" ").decode(errors="replace")
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end, id and score of each lattice edge (fallback byte or piece), shortest first."""
        positions = np.arange(len(data), dtype=np.int32)
        max_lengths = np.repeat(offsets[1:], np.diff(offsets)) - positions
        edges = [
            (starts, starts + length, ids, self.scores[ids])
            for length, starts, ids in self.trie.matches(data, max_lengths)
        ]
        unmatched = np.delete(positions, edges[0][0])
        is_continuation = data[unmatched] >> 6 == 0b10
        fallback = (
            unmatched,
            unmatched + 1,
            self.fallback_ids[data[unmatched]],
            np.where(is_continuation, 0.0, self.fallback_score),
        )
        return tuple(map(np.concatenate, zip(fallback, *edges)))

    def _viterbi(self, words: pa.Array) -> pa.ListArray:
        """Return the ids of the highest-scoring segmentation of each word.

        Every path goes through the positions that no piece spans. The segments between these cut points are
        independent, so they are processed together, one byte per step, and even a very long word takes few steps.
        """
        data, offsets = flatten_bytes(words)
        starts, ends, ids, scores = self._lattice(data, offsets)
        max_ends = np.zeros(len(data) + 1, np.int32)
        np.maximum.at(max_ends, starts + 1, ends)
        cut_points = np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        )
        segment_ids = offsets_to_segment_ids(cut_points)[starts]
        # Each segment has one node per position, including both endpoints.
        sources = starts + segment_ids
        targets = ends + segment_ids
        node_offsets = cut_points + np.arange(len(cut_points))

        best_scores = np.full(node_offsets[-1], -np.inf)
        best_scores[node_offsets[:-1]] = 0
        steps = (ends - cut_points[segment_ids]).astype(
            np.min_scalar_type(np.diff(cut_points).max())
        )
        step_order = np.argsort(steps, kind="stable")
        for start, stop in pairwise(run_offsets(steps[step_order])):
            edges = step_order[start:stop]
            np.maximum.at(
                best_scores, targets[edges], best_scores[sources[edges]] + scores[edges]
            )

        best_edges = np.flatnonzero(
            best_scores[sources] + scores == best_scores[targets]
        )
        backpointers = np.full(len(best_scores), -1)
        np.maximum.at(backpointers, targets[best_edges], best_edges)
        path_ids = np.full(len(data), -1, np.int32)
        edges = backpointers[node_offsets[1:] - 1]
        while len(edges):
            path_ids[starts[edges]] = ids[edges]
            edges = backpointers[sources[edges]]
            edges = edges[edges >= 0]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(path_ids >= 0)[offsets].astype(np.int32),
            path_ids[path_ids >= 0],
        )


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    if processor.is_control(piece_id):
        return b""
    if processor.is_unknown(piece_id):
        return UNKNOWN_SURFACE.encode()
    piece = processor.id_to_piece(piece_id)
    return (
        bytes([int(piece[1:-1], 16)])
        if processor.is_byte(piece_id)
        else piece.replace(SPACE_MARKER, " ").encode()
    )

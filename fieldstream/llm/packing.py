"""Pack documents into fixed-length training sequences, preserving document order.

Filling every sequence completely splits sentences, while cutting only at document boundaries wastes space on
padding. Dynamic programming selects the cut points that minimise total padding plus cut penalties.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from fieldstream.llm.batches import (
    to_binary_array,
    limit_arrow_batch_size,
    byte_slices,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sanitize_text,
)
from fieldstream.llm.sampling import compute_range_bounds
from fieldstream.llm.vocabulary import FRAGMENT_SLICE_BYTES, Encoder, Vocabulary
from fieldstream.session import get_shuffle_partition_count

_TOKENISED_SCHEMA = (
    "shard int, doc_id bigint, n_tokens bigint, ids binary, sentence_starts binary"
)
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_MIN_DOCS_PER_SHARD = 1000


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties. Penalties are measured in padding tokens."""

    length: int = 2048
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 64
    # Number of tokens between candidate cut points within a sentence.
    mid_sentence_step: int = 32
    # Whole documents are packed in chunks of about this many tokens, which bounds memory use per task.
    planned_tokens: int = 4 << 20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    shards: int | None = None,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece (the part of a document within one sequence).

    Each `text` is tokenised and terminated with `end_id`, and every token belongs to exactly one piece. `start` is
    the piece's token offset in its document and `doc_tokens` is the document's token count. `ids` holds the piece's
    `length` token ids as little-endian uint32. Sorting by `sequence_id` and `offset` reproduces the documents in
    `doc_id` order.

    Documents are range-partitioned by `doc_id` into `shards` shards. Each shard is packed by one task, and its
    sequence ids start at its own multiple of 2**32. The default is one shard per shuffle partition, or fewer for
    small inputs. For a given shard count, the result is independent of the input partitioning.

    A null or empty text produces only `end_id`, and a long text spans multiple sequences. Null ids sort first.
    Rows with duplicate ids are all packed, ordered by their tokens. Empty input returns no rows. Other columns
    are ignored.
    """
    docs = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    shards = shards or max(
        1,
        min(
            get_shuffle_partition_count(docs.sparkSession),
            math.ceil(docs.count() / _MIN_DOCS_PER_SHARD),
        ),
    )
    shard_bounds = np.array(compute_range_bounds(docs, shards), np.int64)

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in batches:
            for row_slice in byte_slices(batch["text"], FRAGMENT_SLICE_BYTES):
                doc_ids = batch["doc_id"][row_slice]
                shard_ids = np.searchsorted(
                    shard_bounds, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
                ).astype(np.int32)
                token_columns = _tokenise(batch["text"][row_slice], encoder, end_id)
                yield pa.record_batch(
                    {"shard": shard_ids, "doc_id": doc_ids, **token_columns}
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for chunk in _rebatch_by_tokens(batches, config.planned_tokens):
            pieces = _split_into_pieces(
                chunk, config, max(next_sequence_id, chunk["shard"][0].as_py() << 32)
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    limit_arrow_batch_size(docs.sparkSession)
    sharded_docs = docs.mapInArrow(
        tokenise_partition, _TOKENISED_SCHEMA
    ).repartitionById(len(shard_bounds) + 1, "shard")
    return sharded_docs.sortWithinPartitions("doc_id", "ids").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = PackingConfig.length
) -> DataFrame:
    """Return one row per sequence with its `ids`, `piece_lengths` (for attention masking) and `padding` token count.

    Each sequence is padded to `length` unless its unpadded length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    n_tokens = col("used")
    padding = (
        when(n_tokens.bitwiseAND(n_tokens - 1) == 0, 0)
        .otherwise(length - n_tokens)
        .cast("int")
    )
    pad_bytes = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), padding))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    return sequences.select(
        "sequence_id",
        concat(
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
            pad_bytes,
        ).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
        padding.alias("padding"),
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Select the cuts from ascending `positions` that minimise padding plus penalties, including both endpoints.

    Total padding is `length` per sequence minus a constant, so the optimal cost at a position is the sum of `length`,
    its penalty and the minimum cost within the preceding `length` tokens. A monotonic queue gives this sliding-window
    minimum in amortised constant time. Ties are broken in favour of the later cut.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    queue = deque([0])
    for cut in range(1, len(positions)):
        window_start = positions[cut] - length
        while positions[queue[0]] < window_start:
            queue.popleft()
        predecessors[cut] = best = queue[0]
        costs[cut] = cost = costs[best] + length + penalties[cut]
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(cut)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def _tokenise(texts: pa.Array, encoder: Encoder, end_id: int) -> dict[str, pa.Array]:
    """Return each text's token count, token ids (in the smallest dtype that fits) and sentence start offsets.

    Offsets are measured in tokens and exclude the first sentence.
    """
    fragments, first_fragment = encoder.fragments(texts)
    fragment_ids = encoder.ids(fragments)
    token_offsets = fragment_ids.offsets.to_numpy()
    token_ids = (
        fragment_ids.flatten()
        .to_numpy()
        .astype(np.min_scalar_type(max(encoder.size, end_id)))
    )
    doc_offsets = token_offsets[first_fragment] + np.arange(len(first_fragment))

    data, byte_offsets = flatten_bytes(fragments.dictionary)
    data = np.append(data, np.uint8(0))
    dict_indices = fragments.indices.to_numpy()
    is_sentence_start = np.isin(data[byte_offsets[:-1]], list(b"\n\r"))[dict_indices]
    is_sentence_start[1:] |= np.isin(data[byte_offsets[1:] - 1], list(b".!?"))[
        dict_indices[:-1]
    ]
    is_sentence_start[first_fragment[:-1]] = False
    start_fragments = np.flatnonzero(is_sentence_start)
    sentence_offsets = np.searchsorted(start_fragments, first_fragment)
    sentence_starts = token_offsets[start_fragments] - np.repeat(
        token_offsets[first_fragment[:-1]], np.diff(sentence_offsets)
    )
    return {
        "n_tokens": pa.array(np.diff(doc_offsets)),
        "ids": to_binary_array(
            np.insert(token_ids, token_offsets[first_fragment[1:]], end_id), doc_offsets
        ),
        "sentence_starts": to_binary_array(
            sentence_starts.astype(np.int32), sentence_offsets
        ),
    }


def _rebatch_by_tokens(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.Table]:
    """Yield chunks of whole documents, flushing each as soon as it reaches `target_tokens`."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        start = 0
        for stop, n_tokens in enumerate(batch["n_tokens"].to_pylist(), 1):
            buffered_tokens += n_tokens
            if buffered_tokens >= target_tokens:
                yield pa.Table.from_batches([*buffer, batch[start:stop]])
                buffer, buffered_tokens, start = [], 0, stop
        buffer.append(batch[start:])
    if buffered_tokens:
        yield pa.Table.from_batches(buffer)


def _find_candidate_cuts(
    chunk: pa.Table, doc_starts: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(chunk["sentence_starts"])
    sentence_starts = data.view(np.int32) + np.repeat(
        doc_starts[:-1], np.diff(offsets) // 4
    )
    boundaries = np.sort(np.concatenate([doc_starts, sentence_starts]))
    step = min(config.mid_sentence_step, config.length)
    cut_counts = np.maximum(np.diff(boundaries) - 1, 0) // step
    mid_sentence_cuts = np.repeat(boundaries[:-1], cut_counts) + step * concat_ranges(
        np.ones_like(cut_counts), cut_counts
    )
    positions = np.sort(np.concatenate([boundaries, mid_sentence_cuts]))
    penalties = np.full(len(positions), config.mid_sentence_penalty)
    penalties[np.searchsorted(positions, sentence_starts)] = config.sentence_penalty
    penalties[np.searchsorted(positions, doc_starts)] = 0
    return positions, penalties


def _split_into_pieces(
    chunk: pa.Table, config: PackingConfig, first_sequence_id: int
) -> pa.RecordBatch:
    doc_tokens = chunk["n_tokens"].to_numpy()
    doc_starts = lengths_to_offsets(doc_tokens)
    positions, penalties = _find_candidate_cuts(chunk, doc_starts, config)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.length)
    )
    piece_offsets = np.union1d(cuts, doc_starts)
    doc_indices, sequence_indices = (
        np.searchsorted(starts, piece_offsets[:-1], "right") - 1
        for starts in (doc_starts, cuts)
    )
    data, _ = flatten_bytes(chunk["ids"])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].combine_chunks().take(doc_indices),
            "start": piece_offsets[:-1] - doc_starts[doc_indices],
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(
                data.view(f"u{len(data) // doc_starts[-1]}").astype("<u4"),
                piece_offsets,
            ),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": piece_offsets[:-1] - cuts[sequence_indices],
        }
    )

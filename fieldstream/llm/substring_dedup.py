"""Find and remove substrings duplicated across documents by doubling the window length at each level.

A window of words can only be repeated if both its halves are. All windows are therefore looked up only at a short
length. Each later level looks up just the windows made of two repeated ones, until the target length is reached or
no candidates remain.

Documents are partitioned once into blocks of bounded size. At each level a block sends lookup requests for its
*distinct* candidates, batched by hash range, and receives one bit per candidate. A passage that makes up a third of
the corpus thus costs one entry per block, and positions are never sent with the lookups. Short levels only filter, so
they send 32 bits per window. The last level sends 64 bits in addition to the hash range, so fewer than one range in a
million has a false positive.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from fieldstream.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_string_array,
)
from fieldstream.llm.columns import alias_passthrough_columns
from fieldstream.llm.window_lookup import (
    MAX_ROWS_PER_SENDER,
    REQUEST_SCHEMA,
    Route,
    process_requests,
    decode_responses,
    attach_passthrough_bits,
)
from fieldstream.llm.words import MIX_ONE, Words, find_mask_runs, window_hashes
from fieldstream.scratch import staged

BLOCK_BYTES = 4 << 20
# A window needs far less memory in a hash range than in a block, and fewer ranges mean fewer, larger rows.
_BLOCKS_PER_BUCKET = 4

_REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, length: bigint>>"
_MAX_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _Level:
    length: int
    # If true, a window is a repeat only if it occurs in a document with a smaller id, rather than in any other one.
    earlier_only: bool = False
    tag_type: type = np.uint64

    @classmethod
    def towards(cls, window: int, length: int) -> "_Level":
        """Return a filtering level if `length` is less than `window`, otherwise the final level."""
        return (
            cls(length, tag_type=np.uint32)
            if length < window
            else cls(window, earlier_only=True)
        )


def remove_repeated_substrings(
    docs: DataFrame,
    window: int,
    initial_length: int = 4,
    block_bytes: int = BLOCK_BYTES,
    rows_per_block: int = MAX_ROWS_PER_SENDER,
) -> DataFrame:
    """Remove from each `text` every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are delimited by ASCII whitespace and compared without normalisation, always against the original input. A
    word is removed along with its trailing whitespace; all other text is preserved. Adds `n_words` (before removal),
    `n_removed` and the `removed` spans, in zero-based word offsets. `block_bytes` bounds task memory and
    `rows_per_block` limits the rows that a block's requests are batched into; neither affects the result.

    Null, empty and too short texts are unchanged, and long texts are processed in full. Repeats within a document or
    between rows with the same id are ignored, so duplicate rows get identical results. Null ids sort last. Empty input
    returns no rows. Other columns pass through, unless their names collide with the added columns.
    """
    removal_schema = StructType.fromDDL(_REMOVAL_SCHEMA)
    aliased, restore_columns = alias_passthrough_columns(
        docs.drop(*removal_schema.names), "doc_id", "text"
    )
    blocks, route = _assign_blocks(aliased, block_bytes, rows_per_block)
    level = _Level.towards(window, initial_length)
    responses = _look_up_candidates(blocks, route, level)
    while level.length < window:
        prev_level, level = level, _Level.towards(window, 2 * level.length)
        responses = _look_up_candidates(blocks, route, level, prev_level, responses)

    def deduplicate_block(table: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _DocumentBlock(table)
        return block.without_windows(block.repeated(level, block_responses), window)

    # All levels are part of one query plan, so they reuse the same shuffle of the texts.
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return restore_columns(
        cogrouped.applyInArrow(
            deduplicate_block, StructType(aliased.schema.fields + removal_schema.fields)
        )
    )


def find_longest_repeats(
    docs: DataFrame, initial_length: int = 8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest matching window `length` for each `doc_id` that shares a passage with another document.

    Lengths double from `initial_length` until no candidates remain, so the longest shared passage has at least
    `length` words and fewer than twice as many. Edge cases are handled as in `remove_repeated_substrings`.
    """
    blocks, route = _assign_blocks(
        docs.select("doc_id", "text"), block_bytes, MAX_ROWS_PER_SENDER
    )
    level, all_matches = _Level(initial_length), None
    responses = staged(_look_up_candidates(blocks, route, level))
    while True:
        level_matches = staged(_documents_with_repeats(blocks, level, responses))
        all_matches = (
            level_matches
            if all_matches is None
            else all_matches.unionByName(level_matches)
        )
        if level_matches.isEmpty():
            return all_matches.groupBy("doc_id").agg(F.max("length").alias("length"))
        prev_level = level
        level = _Level(2 * level.length)
        responses = staged(
            _look_up_candidates(blocks, route, level, prev_level, responses)
        )


def _assign_blocks(
    docs: DataFrame, block_bytes: int, rows_per_block: int
) -> tuple[DataFrame, Route]:
    """Return the documents with a `block` column, and a route whose hash range count scales with the block count."""
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)
    partition_key = coalesce(col("doc_id").cast("bigint"), xxhash64("text"))
    route = Route.to(max(num_blocks // _BLOCKS_PER_BUCKET, parallelism), rows_per_block)
    return (
        docs.withColumn("block", pmod(xxhash64(partition_key), lit(num_blocks))),
        route,
    )


def _look_up_candidates(
    blocks: DataFrame,
    route: Route,
    level: _Level,
    prev_level: _Level | None = None,
    prev_responses: DataFrame | None = None,
) -> DataFrame:
    """Return lookup responses for one level's candidates: all windows, or those whose halves repeat at `prev_level`."""

    def request_all_windows(table: pa.Table) -> pa.Table:
        block = _DocumentBlock(table)
        return block.questions(level, block.room >= level.length, route)

    def request_filtered_windows(
        table: pa.Table, block_responses: pa.Table
    ) -> pa.Table:
        block = _DocumentBlock(table)
        repeated_halves = block.repeated(prev_level, block_responses)
        candidates = (
            repeated_halves
            & np.roll(repeated_halves, prev_level.length - level.length)
            & (block.room >= level.length)
        )
        return block.questions(level, candidates, route)

    by_block = blocks.groupBy("block")
    if prev_level is None:
        requests = by_block.applyInArrow(request_all_windows, REQUEST_SCHEMA)
    else:
        requests = by_block.cogroup(prev_responses.groupBy("block")).applyInArrow(
            request_filtered_windows, REQUEST_SCHEMA
        )
    return process_requests(requests, route, level.tag_type)


def _documents_with_repeats(
    blocks: DataFrame, level: _Level, responses: DataFrame
) -> DataFrame:
    def find_matching_doc_ids(table: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _DocumentBlock(table)
        row_indices = np.unique(
            offsets_to_segment_ids(block.words.first)[
                block.repeated(level, block_responses)
            ]
        )
        return pa.table(
            {"doc_id": block.table["doc_id"].take(row_indices).cast(pa.int64())}
        )

    matches = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(find_matching_doc_ids, "doc_id bigint")
    )
    return matches.withColumn("length", lit(level.length).cast("bigint"))


class _DocumentBlock:
    """One block's documents, sorted so that word positions are deterministic across levels and task retries."""

    def __init__(self, table: pa.Table):
        self.number = table["block"][0].as_py()
        self.table = table.drop_columns("block").sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.words = words = Words(self.table["text"])
        self.hashes = words.hashes()
        self.doc_ids = np.repeat(
            self.table["doc_id"].cast(pa.int64()).fill_null(_MAX_DOC_ID).to_numpy(),
            words.counts,
        )
        # The number of words from each word to the end of its document.
        self.room = np.repeat(words.first[1:], words.counts) - np.arange(
            len(self.hashes)
        )

    def _grouped(
        self, length: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group candidates by window hash and return the sorted positions, group offsets and distinct hashes."""
        positions = np.flatnonzero(candidates)
        hashes = window_hashes(self.hashes, length)[positions]
        order = np.argsort(hashes)
        hashes = hashes[order]
        group_offsets = run_offsets(hashes)
        return positions[order], group_offsets, hashes[group_offsets[:-1]]

    def questions(
        self, level: _Level, candidates: np.ndarray, route: Route
    ) -> pa.Table:
        """Build lookup requests for the distinct candidates, with the candidate mask passed through to this block."""
        positions, group_offsets, hashes = self._grouped(level.length, candidates)
        if level.tag_type is np.uint64:
            tags = window_hashes(self.hashes, level.length, MIX_ONE)[
                positions[group_offsets[:-1]]
            ]
        else:
            tags = hashes.astype(level.tag_type)
        min_doc_ids = (
            np.minimum.reduceat(self.doc_ids[positions], group_offsets[:-1])
            if level.earlier_only
            else None
        )
        return attach_passthrough_bits(
            route.questions(self.number, route.targets(hashes), tags, min_doc_ids),
            self.number,
            candidates,
        )

    def repeated(self, level: _Level, responses: pa.Table) -> np.ndarray:
        """Return a mask of the words that start a repeated window, based on this block and the lookup responses."""
        candidates, in_other_block = decode_responses(responses, len(self.hashes))
        positions, group_offsets, _ = self._grouped(level.length, candidates)
        doc_ids = self.doc_ids[positions]
        counts = np.diff(group_offsets)
        min_doc_ids = np.minimum.reduceat(doc_ids, group_offsets[:-1])
        is_repeated = np.zeros(len(self.hashes), bool)
        if level.earlier_only:
            is_repeated[positions] = np.repeat(in_other_block, counts) | (
                doc_ids > np.repeat(min_doc_ids, counts)
            )
        else:
            is_repeated[positions] = np.repeat(
                in_other_block
                | (np.maximum.reduceat(doc_ids, group_offsets[:-1]) > min_doc_ids),
                counts,
            )
        return is_repeated

    def without_windows(self, start_mask: np.ndarray, length: int) -> pa.Table:
        """Return the block's rows with the `length`-word windows that begin at `start_mask` removed."""
        words = self.words
        covered_until = np.maximum.accumulate(
            np.where(start_mask, np.arange(len(start_mask)) + length, 0)
        )
        covered = covered_until > np.arange(len(start_mask))
        span_starts, span_ends = find_mask_runs(covered, words.first)
        span_offsets = np.searchsorted(span_starts, words.first)
        span_docs = offsets_to_segment_ids(span_offsets)
        byte_starts = words.starts[span_starts]
        byte_lengths = (
            np.minimum(
                np.append(words.starts, len(words.data))[span_ends],
                words.offsets[span_docs + 1],
            )
            - byte_starts
        )
        deduped_offsets = words.offsets - lengths_to_offsets(byte_lengths)[span_offsets]
        deduped = to_string_array(
            np.delete(words.data, concat_ranges(byte_starts, byte_lengths)),
            deduped_offsets,
        )
        original = self.table["text"]
        texts = deduped.take(
            pa.array(np.arange(len(deduped)), mask=original.is_null().to_numpy())
        ).cast(original.type)
        spans = pa.StructArray.from_arrays(
            [span_starts - words.first[span_docs], span_ends - span_starts],
            ["start", "length"],
        )
        return (
            self.table.set_column(self.table.column_names.index("text"), "text", texts)
            .append_column("n_words", pa.array(words.counts))
            .append_column(
                "n_removed",
                pa.array(
                    np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets])
                ),
            )
            .append_column(
                "removed",
                pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            )
        )

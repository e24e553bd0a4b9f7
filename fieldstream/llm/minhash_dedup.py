"""Near-duplicate detection using MinHash LSH with sequential Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Deduplicate documents with identical shingle sets.
2. Generate candidate pairs from documents that share an LSH band.
3. Compare additional MinHash values in batches, pruning a pair as soon as the posterior probability that it meets
   the threshold falls below the configured miss probability. This step shuffles only signatures, not text.
4. Shuffle the remaining texts by candidate cluster and verify pairs by exact Jaccard similarity on their full
   shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    lit,
    min_by,
    when,
    xxhash64,
)

from fieldstream.llm.batches import (
    to_binary_array,
    limit_arrow_batch_size,
    byte_slices,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from fieldstream.llm.columns import alias_passthrough_columns
from fieldstream.llm.linking import (
    PredicateFactory,
    PairPredicate,
    components,
    min_id_components,
    find_spanning_edges,
)
from fieldstream.llm.words import GOLDEN, Words, mix64, window_hashes
from fieldstream.scratch import staged, temporary_stages

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, n_bytes bigint, digest binary, bands array<bigint>, signature binary"
# Small enough for a slice's shingles to stay in the CPU cache while all hash functions are applied.
_SKETCH_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection."""

    # Minimum Jaccard similarity between two shingle sets, in percent.
    percent: int = 80
    shingle_words: int = 5
    # LSH false negative rate for a pair exactly at the threshold. Also the posterior cutoff for pruning.
    miss_probability: float = 1e-6
    band_rows: int = 5
    batches: int = 4
    batch_size: int = 32
    # Block sizes: signatures per block of an LSH bucket, and bytes of text per block of a cluster.
    block_signatures: int = 2048
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must be in 1..100 and miss_probability between 0 and 1"
            )

    @property
    def bands(self) -> int:
        band_miss_probability = max(
            1 - (self.percent / 100) ** self.band_rows, self.miss_probability
        )
        return math.ceil(
            math.log(self.miss_probability) / math.log(band_miss_probability)
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs after each batch to remain a candidate.

        Assumes a uniform prior on similarity. Signatures store one byte per MinHash value, so different values
        collide with probability 1/256. The miss probability is split evenly across batches.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        match_probability = similarity + (1 - similarity) / 256
        meets_threshold = similarity >= min(self.percent / 100, similarity[-1])
        min_matches = []
        for n_compared in range(
            self.batch_size, self.batches * self.batch_size + 1, self.batch_size
        ):
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_probability) + (
                n_compared - matches
            ) * np.log1p(-match_probability)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            min_matches.append(
                int(np.argmax(posterior >= self.miss_probability / self.batches))
            )
        return min_matches


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Each `text` is lowercased (ASCII only), split on ASCII whitespace and represented by the 64-bit hashes of its
    distinct shingles. A text shorter than one shingle is hashed as a single shingle; long texts are not truncated.
    `component_id` is the minimum id in the connected component of similar documents, and only the document with
    that id is kept.

    Null or blank texts never match. Neither do rows with a null id, which are kept with a null `component_id`.
    Rows with duplicate ids each produce an output row. Empty input returns no rows. Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    with temporary_stages(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(docs, config))
        is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        sketch_aggs = [
            first(name).alias(name) for name in ("n_shingles", "bands", "signature")
        ]
        canonical_aggs = [
            F.min("doc_id").alias("node"),
            min_by("n_bytes", "doc_id").alias("n_bytes"),
        ]
        unique_sketches = stage(
            sketches.filter(is_comparable)
            .groupBy("digest")
            .agg(*canonical_aggs, *sketch_aggs)
        )
        signatures = unique_sketches.select("node", "n_shingles", "signature")

        buckets = unique_sketches.select(
            explode("bands").alias("group"), "node", lit(1).alias("weight")
        )
        candidate_edges = find_spanning_edges(
            buckets,
            signatures,
            _make_candidate_filter(config),
            config.block_signatures,
            stage,
        )

        # Add a fixed overhead per text so that blocks of short texts also have a bounded number of pairs.
        weight = col("n_bytes") + config.block_bytes // config.block_signatures
        clusters = components(candidate_edges, stage).join(unique_sketches, "node")
        candidates = stage(
            clusters.select(
                col("component").alias("group"),
                weight.alias("weight"),
                *signatures.columns
            )
        )
        texts = stage(
            candidates.select(signatures.columns).join(
                docs.toDF("node", "text"), "node"
            )
        )
        members = candidates.select("group", "node", "weight")
        verified_edges = find_spanning_edges(
            members, texts, _make_jaccard_verifier(config), config.block_bytes, stage
        )

        digest_components = unique_sketches.select("digest", "node").join(
            min_id_components(verified_edges, stage), "node", "left"
        )
        component_id = when(is_comparable, coalesce("component_id", "node")).otherwise(
            col("doc_id")
        )
        joined = sketches.join(digest_components, "digest", "left")
        result = joined.select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )
        return staged(result).withColumn(
            "kept", col("doc_id").eqNullSafe(col("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, with all columns, deduplicated on id and text."""
    aliased_docs, restore_columns = alias_passthrough_columns(docs, "doc_id", "text")
    duplicate_ids = (
        find_near_duplicates(aliased_docs, config).filter("NOT kept").select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", xxhash64("text")).orderBy("doc_id")
    )
    deduplicated = (
        aliased_docs.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return restore_columns(deduplicated.select(aliased_docs.columns))


def _build_shingle_sets(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, plus per-text offsets."""
    # Zero-pad each text so that one shorter than `shingle_size` still produces a single shingle.
    padded = np.insert(words.hashes(), np.repeat(words.first[1:], shingle_size - 1), 0)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = words.first[:-1] + np.arange(len(counts)) * (shingle_size - 1)
    shingles = window_hashes(padded, shingle_size)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_distinct = np.ones(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[offsets] = True
    return shingles[is_distinct[:-1]], lengths_to_offsets(is_distinct)[offsets]


def _compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    n_band_hashes = config.bands * config.band_rows
    n_hashes = n_band_hashes + config.batches * config.batch_size
    seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN)
    masks = (seeds >> 32).astype(np.uint32)
    multipliers = seeds.astype(np.uint32) | 1

    def sketch_slice(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        words = Words(texts, lower_ascii=True)
        shingles, offsets = _build_shingle_sets(words, config.shingle_words)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        row_indices = np.arange(len(offsets), dtype=np.int32)
        shingles_u32 = shingles.astype(np.uint32)
        starts = offsets[non_empty_rows]
        minhashes = np.zeros((n_hashes, len(texts)), np.uint64)
        permuted = np.empty_like(shingles_u32)
        for minhash_row, mask, multiplier in zip(minhashes, masks, multipliers):
            np.multiply(
                np.bitwise_xor(shingles_u32, mask, out=permuted),
                multiplier,
                out=permuted,
            )
            minhash_row[non_empty_rows] = np.minimum.reduceat(permuted, starts)
        bands = seeds[: config.bands, None]
        for values in np.split(minhashes[:n_band_hashes], config.band_rows):
            bands = mix64(bands ^ values)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_shingles": np.diff(offsets),
                "n_bytes": np.diff(words.offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ],
                "bands": pa.ListArray.from_arrays(
                    row_indices * config.bands, bands.T.ravel().view(np.int64)
                ),
                "signature": to_binary_array(
                    mix64(minhashes[n_band_hashes:]).T.astype(np.uint8),
                    row_indices * (n_hashes - n_band_hashes),
                ),
            }
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in byte_slices(batch["text"], _SKETCH_SLICE_BYTES):
                yield sketch_slice(*batch[row_slice].columns)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.mapInArrow(sketch_partition, _SKETCH_SCHEMA)


def _make_candidate_filter(config: MinHashConfig) -> PredicateFactory:
    """Return a predicate factory that prunes pairs by set size ratio and signature match count."""
    min_matches_per_batch = config.least_matches()

    def make_predicate(table: pa.Table, _: np.ndarray) -> PairPredicate:
        sizes = table["n_shingles"].to_numpy()
        signatures = flatten_bytes(table["signature"])[0].reshape(
            len(table), config.batches, -1
        )

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            smaller = np.minimum(sizes[left], sizes[right])
            larger = np.maximum(sizes[left], sizes[right])
            active = 100 * smaller >= config.percent * larger
            matches = np.zeros(len(left), np.int64)
            for batch, min_matches in enumerate(min_matches_per_batch):
                matches[active] += (
                    signatures[left[active], batch] == signatures[right[active], batch]
                ).sum(axis=1)
                active &= matches >= min_matches
            return active

        return is_candidate

    return make_predicate


def _make_jaccard_verifier(config: MinHashConfig) -> PredicateFactory:
    """Return a predicate factory that accepts candidate pairs whose exact Jaccard similarity meets the threshold."""
    candidate_filter = _make_candidate_filter(config)

    def make_predicate(table: pa.Table, tile_offsets: np.ndarray) -> PairPredicate:
        is_candidate = candidate_filter(table, tile_offsets)
        tile_ids = offsets_to_segment_ids(tile_offsets)
        shingles, offsets = _build_shingle_sets(
            Words(table["text"], lower_ascii=True), config.shingle_words
        )
        sizes = np.diff(offsets)

        @cache
        def get_tile_bitsets(tile_id: int) -> np.ndarray:
            set_offsets = offsets[tile_offsets[tile_id] : tile_offsets[tile_id + 1] + 1]
            return _shared_shingle_bitsets(
                shingles[set_offsets[0] : set_offsets[-1]], set_offsets
            )

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            candidates = np.flatnonzero(is_candidate(left, right))
            overlap = np.zeros(len(left), np.int64)
            for start, stop in pairwise(run_offsets(tile_ids[left[candidates]])):
                pairs = candidates[start:stop]
                tile_id = tile_ids[left[pairs[0]]]
                bitsets = get_tile_bitsets(tile_id)
                tile_start = tile_offsets[tile_id]
                overlap[pairs] = np.bitwise_count(
                    bitsets[left[pairs] - tile_start]
                    & bitsets[right[pairs] - tile_start]
                ).sum(axis=1)
            return (overlap > 0) & (
                100 * overlap >= config.percent * (sizes[left] + sizes[right] - overlap)
            )

        return is_near_duplicate

    return make_predicate


def _shared_shingle_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one bitset per shingle set, with a bit for each shingle that occurs in more than one set."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    set_ids = offsets_to_segment_ids(offsets)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    bit_indices = offsets_to_segment_ids(lengths_to_offsets(doc_freqs[doc_freqs > 1]))
    bitsets = np.zeros(
        (len(offsets) - 1, np.count_nonzero(doc_freqs > 1) // 64 + 1), np.uint64
    )
    np.add.at(
        bitsets.ravel(),
        set_ids * bitsets.shape[1] + bit_indices // 64,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitsets

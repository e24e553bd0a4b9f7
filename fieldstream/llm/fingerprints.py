"""I-Match fingerprints (Chowdhury, Frieder, Grossman and McCabe, 2002), using only built-in Spark functions.

The most common and the rarest terms in a corpus do little to identify a document. Each text is reduced to its sorted
distinct terms with a mid-range inverse document frequency (IDF), and those are hashed. A single changed term changes
that hash, so the lexicon is partitioned into random subsets that are hashed separately (Kołcz, Chowdhury and
Alspector, 2004). Subset sizes decay geometrically, so for a text of any length, some subsets contain so few of its
terms that their signatures survive even a large edit.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    floor,
    get,
    least,
    left,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldstream.functions.columns import ColumnOrName
from fieldstream.llm.columns import alias_passthrough_columns
from fieldstream.scratch import staged, temporary_stages

NUM_SUBSETS = 96
# Subset size decays by a factor of e over this many subsets.
_SUBSETS_PER_E_FOLD = 12
_MOST_BROADCAST_ROWS = 2_000_000
# Texts form a family (a bottom-k MinHash bucket) if this many of their lowest term hashes match, as they do for
# most near-duplicates.
_FAMILY_TERMS = 8
_FULL_TEXT_SUBSET = 0xFF


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(2), max_idf: float = math.log(10_000)
) -> DataFrame:
    """Return the hash of every `term` whose IDF over `docs` is between `min_idf` and `max_idf`.

    IDF is ln(documents / documents containing the term), with identical texts counted as one document. For `min_idf`,
    each family of near-duplicates also has a total weight of one. Otherwise a large family would make its shared
    terms look common, leaving only the terms in which its members differ.

    The lexicon doesn't grow with the corpus: it has at most exp(`max_idf`) times as many terms as the average
    document. It gets a broadcast hint only if its row count is small enough.
    """
    text = coalesce("text", lit(""))
    hashed_df = docs.select(xxhash64(text).alias("text_hash"), text.alias("text"))
    family_key = xxhash64(
        F.slice(
            sort_array(transform(_extract_terms(text), _term_hash)), 1, _FAMILY_TERMS
        )
    )
    with temporary_stages(docs.sparkSession) as stage:
        texts_df = stage(
            hashed_df.groupBy("text_hash", family_key.alias("family")).agg(
                count("*").alias("copies")
            )
        )
        families_df = stage(texts_df.groupBy("family").agg(count("*").alias("members")))
        duplicates_df = stage(
            texts_df.join(families_df, "family")
            .filter("copies > 1 OR members > 1")
            .drop("family")
        )
        weighted_df = hashed_df.join(
            _broadcast_if_small(duplicates_df), "text_hash", "left"
        ).fillna(1, ["copies", "members"])
        words_df = weighted_df.select(
            "copies", "members", explode(_extract_terms(text)).alias("word")
        )
        # Round so that floating-point summation order doesn't affect terms at the boundaries of the IDF range.
        doc_freq_df = words_df.groupBy(_term_hash("word").alias("term")).agg(
            F.round(F.sum(1 / col("copies"))).alias("texts"),
            F.round(F.sum(1 / col("copies") / col("members")), 6).alias("families"),
        )
        is_rare = log(lit(texts_df.count()) / col("texts")) > max_idf
        is_common = col("families") > round(families_df.count() / math.exp(min_idf), 6)
        return _broadcast_if_small(
            staged(doc_freq_df.filter(~is_rare & ~is_common).select("term"))
        )


def fingerprint_texts(
    df: DataFrame, lexicon: DataFrame, key: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Replace `text` with its `fingerprint`: space-separated signatures, one per subset in which it has terms.

    A signature is the subset index followed by the hash of the terms, in hex. A text with no lexicon terms gets a
    single signature of the full text. Input that is already partitioned by some of the `key` columns isn't shuffled.

    Null text is treated as empty, long texts aren't truncated, and identical texts get identical fingerprints. Rows
    with the same key and text are deduplicated, even if the key is null. Empty input gives empty output. Other
    columns pass through, except an existing `fingerprint` column.
    """
    df, restore_names = alias_passthrough_columns(df.drop("fingerprint"), *key, "text")
    output_cols = df.drop("text").columns
    passthrough_cols = df.drop(*key, "text").columns
    text = coalesce("text", lit(""))
    hashed_df = df.withColumns(
        {
            "text_hash": xxhash64(text),
            "all_terms": transform(_extract_terms(text), _term_hash),
        }
    )
    words_df = hashed_df.select(
        "text_hash",
        *output_cols,
        "all_terms",
        posexplode_outer("all_terms").alias("place", "word"),
    )
    # Attach the term list and passthrough columns only to each text's first row, which the filter always retains.
    payload = when(
        coalesce("place", lit(0)) == 0, struct("all_terms", *passthrough_cols)
    ).alias("own")
    joined_df = words_df.select("text_hash", *key, "word", payload).join(
        lexicon, col("word") == col("term"), "left"
    )
    # The aggregation sorts one row per collected term. Most of a text's terms are in the lexicon, so collect only
    # the few that aren't and subtract them from the full list.
    excluded_terms = collect_set(when(col("term").isNull(), col("word")))
    first_payload = first("own", ignorenulls=True)
    texts_df = (
        joined_df.filter("term IS NULL OR own IS NOT NULL")
        .groupBy("text_hash", *key)
        .agg(
            first_payload.alias("own"),
            sort_array(array_except(first_payload["all_terms"], excluded_terms)).alias(
                "terms"
            ),
        )
    )

    # Each subset is a hash range, so its terms form a contiguous slice of the sorted list.
    subsets = col("subsets")
    boundaries = col("edges")
    positions = sequence(lit(0), size("terms"))
    boundary_positions = F.filter(
        positions, lambda pos: ~get(subsets, pos).eqNullSafe(get(subsets, pos - 1))
    )
    signatures = transform(
        F.slice(boundaries, 1, size(boundaries) - 1),
        lambda start, i: _encode_signature(
            subsets[start],
            xxhash64(F.slice("terms", start + 1, boundaries[i + 1] - start)),
        ),
    )
    fingerprint = when(size("terms") > 0, array_join(signatures, " ")).otherwise(
        _encode_signature(lit(_FULL_TEXT_SUBSET), col("text_hash"))
    )
    segmented_df = texts_df.withColumn(
        "subsets", transform("terms", _assign_subset)
    ).withColumn("edges", boundary_positions)
    return restore_names(
        segmented_df.select(*key, "own.*", fingerprint.alias("fingerprint")).select(
            *output_cols, "fingerprint"
        )
    )


def fingerprint_similarity(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the fraction (0 to 1) of subsets with matching signatures, out of those present in either fingerprint."""
    signatures = split(fingerprint, " ")
    other_signatures = split(other, " ")
    subsets = array_distinct(
        transform(
            concat(signatures, other_signatures),
            lambda signature: left(signature, lit(2)),
        )
    )
    return size(array_intersect(signatures, other_signatures)) / size(subsets)


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if df.count() <= _MOST_BROADCAST_ROWS else df


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def _term_hash(word: ColumnOrName) -> Column:
    return shiftrightunsigned(xxhash64(word), 1)


def _assign_subset(term: Column) -> Column:
    return least(
        floor(-_SUBSETS_PER_E_FOLD * log((term + 1.0) / 2.0**63)), lit(NUM_SUBSETS - 1)
    )


def _encode_signature(subset: Column, digest: Column) -> Column:
    return lpad(
        F.hex(
            shiftleft(subset.cast("bigint"), 56).bitwiseOR(
                shiftrightunsigned(digest, 8)
            )
        ),
        16,
        "0",
    )

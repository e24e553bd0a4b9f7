import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import avg, col, lit

from fieldstream.llm import fingerprints, queries
from fieldstream.llm.corpus import read_documents
from fieldstream.llm.fingerprints import (
    NUM_SUBSETS,
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support.physical import get_max_operator_output_rows, get_physical_plan

SPARK_HASH_SEED = 42


def brute_force_fingerprints(texts, min_idf, max_idf):
    term_sets = [set(re.findall(r"[^\W_]+", (text or "").lower())) for text in texts]
    terms_by_text = {text or "": terms for text, terms in zip(texts, term_sets)}
    clusters = defaultdict(list)
    weighted_doc_freq = Counter()
    doc_freq = Counter(term for terms in terms_by_text.values() for term in terms)
    for terms in terms_by_text.values():
        hashes = sorted(
            xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED) for term in terms
        )
        clusters[tuple(hashes[:8])].append(terms)
    for members in clusters.values():
        for terms in members:
            weighted_doc_freq.update(
                dict.fromkeys(terms, 1 / len(members) / len(clusters))
            )
    for text, terms in zip(texts, term_sets):
        non_rare_terms = (
            term
            for term in terms
            if math.log(len(terms_by_text) / doc_freq[term]) <= max_idf
        )
        lexicon_terms = (
            term
            for term in non_rare_terms
            if min_idf <= -math.log(weighted_doc_freq[term])
        )
        digests = defaultdict(lambda: SPARK_HASH_SEED)
        for term_hash in sorted(
            xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED) >> 1
            for term in lexicon_terms
        ):
            subset = min(int(-12 * math.log((term_hash + 1) / 2**63)), NUM_SUBSETS - 1)
            digests[subset] = xxhash.xxh64_intdigest(
                term_hash.to_bytes(8, "little"), digests[subset]
            )
        digests = digests or {
            255: xxhash.xxh64_intdigest((text or "").encode(), SPARK_HASH_SEED)
        }
        yield " ".join(
            f"{subset:02X}{digest >> 8:014X}" for subset, digest in digests.items()
        )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(10)
    return [
        *(generate_text(rng, 300) for _ in range(100)),
        *EDGE_CASE_TEXTS,
        "one",
        generate_text(rng, 50_000),
    ]


def test_fingerprints_match_brute_force_without_python_udfs(spark, texts):
    docs_df = documents(spark, enumerate(texts))
    fingerprints_df = fingerprint_texts(docs_df, build_lexicon(docs_df, 1.0, 4.2))
    assert [row.fingerprint for row in sorted(fingerprints_df.collect())] == list(
        brute_force_fingerprints(texts, 1.0, 4.2)
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(fingerprints_df))


def test_similarity_ignores_order_case_and_noise_terms_and_decreases_with_edit_size(
    spark, texts
):
    words = split_words(texts[0])
    other_words = split_words(texts[1])
    variants = [words, [*map(str.upper, words[::-1]), "ke", "unheard"]]
    variants += [
        words[:285] + other_words[:15],
        words[:200] + other_words[:100],
        other_words,
    ]
    lexicon_df = build_lexicon(documents(spark, enumerate(texts)))
    fingerprints_df = fingerprint_texts(
        documents(spark, enumerate(map(" ".join, variants))), lexicon_df
    ).orderBy("doc_id")
    identical, reordered, small_edit, large_edit, unrelated = (
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(
                "fingerprint", lit(fingerprints_df.first().fingerprint)
            )
        ).collect()
    )
    assert 1 == identical == reordered > small_edit > large_edit > 0.1 > unrelated >= 0


@pytest.mark.parametrize("near, exact", [(14, 0), (50, 0), (105, 105), (400, 0)])
def test_large_near_duplicate_cluster_keeps_high_similarity(spark, texts, near, exact):
    # Synthetic near-duplicates, each with one word replaced.
    words = split_words(generate_text(random.Random(11), 300))
    near_duplicates = [
        " ".join([*words[: n % 300], f"changed{n}", *words[n % 300 + 1 :]])
        for n in range(near)
    ]
    docs_df = documents(
        spark, enumerate([*near_duplicates, *texts[:100], *[texts[0]] * exact])
    )
    fingerprints_df = fingerprint_texts(docs_df, build_lexicon(docs_df))
    similarity_to_first = fingerprint_similarity(
        "fingerprint", lit(fingerprints_df.where("doc_id = 0").first().fingerprint)
    )
    avg_similarity = dict(
        fingerprints_df.where("doc_id > 0")
        .groupBy(col("doc_id") < near)
        .agg(avg(similarity_to_first))
        .collect()
    )
    assert avg_similarity[True] > 0.85 and avg_similarity[False] < 0.05


def test_exact_duplicates_do_not_change_lexicon(spark, texts):
    original_df, duplicated_df = (
        documents(spark, enumerate(texts + texts[:1] * num_copies))
        for num_copies in (0, 200)
    )
    assert sorted(build_lexicon(original_df, 1.0, 4.2).collect()) == sorted(
        build_lexicon(duplicated_df, 1.0, 4.2).collect()
    )


def test_handles_null_keys_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [(None, "a b"), (None, "c"), (1, "a b"), (1, "a b"), (2, None), (3, "")]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "term", "terms", "own", "word", "fingerprint"
    )
    fingerprints_df = fingerprint_texts(docs_df, build_lexicon(docs_df, 0, 10))
    assert fingerprints_df.columns == [
        "doc_id",
        "term",
        "terms",
        "own",
        "word",
        "a.b",
        "fingerprint",
    ]
    assert sorted(
        Counter(
            (row.term, row.fingerprint) for row in fingerprints_df.collect()
        ).values()
    ) == [1, 2, 2]
    assert (
        fingerprint_texts(
            documents(spark, []), build_lexicon(documents(spark, []))
        ).collect()
        == []
    )


def test_plan_does_not_keep_one_row_per_lexicon_term(spark):
    rng = random.Random(12)
    texts = [
        " ".join(
            ["the", *(f"w{n}" for n in rng.sample(range(500), 100)), f"rare{doc_id}"]
        )
        for doc_id in range(200)
    ]
    docs_df = documents(spark, enumerate(texts))
    fingerprints_df = fingerprint_texts(docs_df, build_lexicon(docs_df, 1.0, 4.2))
    assert 0 < get_max_operator_output_rows(fingerprints_df, "Filter") <= 3 * len(texts)
    assert [row.fingerprint for row in sorted(fingerprints_df.collect())] == list(
        brute_force_fingerprints(texts, 1.0, 4.2)
    )


@pytest.mark.parametrize("join", ["broadcast", "merge"])
def test_handles_full_partial_and_zero_lexicon_coverage(spark, monkeypatch, join):
    monkeypatch.setattr(fingerprints, "_MOST_BROADCAST_ROWS", -1)
    texts = [
        "oat rye",
        "the oat rye",
        "rye the spelt",
        "the",
        "the millet",
        "the the barley",
        "?!",
        "",
        None,
    ]
    rows = [*enumerate(texts), (None, "rye the spelt"), (None, None), (0, "the millet")]
    docs_df = documents(spark, rows + rows)
    fingerprints_df = fingerprint_texts(
        docs_df, build_lexicon(docs_df, 0.7, 1.5).hint(join)
    )
    expected = dict(zip(texts, brute_force_fingerprints(texts, 0.7, 1.5)))
    assert expected["oat rye"] == expected["the oat rye"] != expected["rye the spelt"]
    assert Counter(map(tuple, fingerprints_df.collect())) == Counter(
        (doc_id, expected[text]) for doc_id, text in rows
    )


def test_sample_duplicates_share_fingerprints_and_collisions_are_rare(
    spark, sample_dir
):
    rows = (
        queries.fingerprints(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    distinct_texts = {row.text for row in rows}
    assert (
        len({(row.text, row.fingerprint) for row in rows})
        == len(distinct_texts)
        < len(rows)
    )
    assert len({row.fingerprint for row in rows}) > 0.95 * len(distinct_texts)

import math
import random
from itertools import combinations

import numpy as np
import pytest

from fieldstream.llm import queries
from fieldstream.llm.expected import NEAR_DEDUP_SQL
from fieldstream.llm.linking import union_find
from fieldstream.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    run_sql_on_documents,
    add_conflicting_columns,
    split_words,
)
from tests.support.comparison import diff_results


def brute_force_dedup(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    pairs = combinations((doc_id for doc_id in shingles if shingles[doc_id]), 2)
    overlaps = ((a, b, len(shingles[a] & shingles[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = find_connected_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def build_edge_case_corpus():
    rng = random.Random(3)
    numbered_words = [f"w{i}" for i in range(400)]
    long_text = generate_text(rng, 30_000)
    base_words = split_words(generate_text(rng, 120))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É a",
        "é A",
        long_text,
        long_text[3000:],
        *[generate_text(rng, 30)] * 40,
    ]
    # A chain in which only adjacent documents are similar, and pairs at and just below 85% Jaccard similarity.
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 200, 7)
    ]
    texts += [
        " ".join(prefix + word for word in numbered_words[:size])
        for prefix, size in zip("aabb", [104, 89, 104, 88])
    ]
    # A large cluster of near-duplicates, many of which fall below the threshold against every other member.
    for variant_id in range(150):
        edited_positions = set(rng.sample(range(120), rng.randint(1, 3)))
        texts.append(
            " ".join(
                f"edit{variant_id}" if position in edited_positions else word
                for position, word in enumerate(base_words)
            )
        )
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "blocks",
    [{}, {"block_signatures": 16, "block_bytes": 20_000}],
    ids=["whole", "split"],
)
def test_components_match_brute_force_regardless_of_block_size(spark, blocks):
    rows = build_edge_case_corpus()
    result_df = find_near_duplicates(
        documents(spark, rows), MinHashConfig(85, **blocks)
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_dedup(rows, 85)


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_pruning_rejects_dissimilar_pairs_early_and_keeps_pairs_at_threshold(percent):
    config = MinHashConfig(percent)
    threshold = percent / 100
    min_matches = config.least_matches()
    prune_probability = sum(
        math.comb(num_hashes, matches)
        * threshold**matches
        * (1 - threshold) ** (num_hashes - matches)
        for num_hashes, required_matches in zip([32, 64, 96, 128], min_matches)
        for matches in range(required_matches)
    )
    assert prune_probability < 10 * config.miss_probability
    assert min_matches[0] > 0 and min_matches[-1] / 128 > threshold - 0.25
    assert (1 - threshold**config.band_rows) ** config.bands <= config.miss_probability


def test_union_find_merges_edges_in_bulk():
    rng = np.random.default_rng(4)
    left, right = rng.integers(0, 300, (2, 220))
    assert dict(
        enumerate(union_find(np.arange(300), left, right))
    ) == find_connected_components(range(300), zip(left, right))


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(5), 80)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, None),
        (6, None),
        (None, text),
        (7, "other"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "kept", "copy", "node", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated_df.collect()) == [
        (n, "mine") for n in (0, 3, 5, 6, 7)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_results_match_reference_sql(spark, sample_dir):
    expected = run_sql_on_documents(NEAR_DEDUP_SQL, sample_dir)
    assert (
        diff_results(queries.minhash_dedup(spark, sample_dir).toArrow(), expected) == ""
    )

import math
import random

import numpy as np
import pytest

from fieldstream.llm import queries
from fieldstream.llm.expected import SUBSTRING_DEDUP_SQL
from fieldstream.llm.substring_dedup import (
    find_longest_repeats,
    remove_repeated_substrings,
)
from fieldstream.llm.window_lookup import MAX_ROWS_PER_SENDER, Route
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql_on_documents,
    add_conflicting_columns,
    split_words,
)
from tests.support.comparison import diff_results
from tests.support.physical import get_physical_plan


def sliding_windows(text, length):
    words = split_words(text)
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_dedup(rows, length):
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(sliding_windows(text, length), doc_id))
    for doc_id, text in rows:
        rank, words = math.inf if doc_id is None else doc_id, split_words(text)
        starts = [
            start
            for start, window in enumerate(sliding_windows(text, length))
            if min_doc_ids.get(window, rank) < rank
        ]
        removed = {
            position for start in starts for position in range(start, start + length)
        }
        yield doc_id, len(words), len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


@pytest.mark.parametrize(
    ("window", "first_length", "rows_per_block"),
    [(13, 4, 4096), (6, 1, 4096), (3, 4, 4096), (13, 4, 4), (7, 4, 2)],
)
def test_dedup_matches_brute_force(spark, window, first_length, rows_per_block):
    rng = random.Random(window)
    passage = split_words(generate_text(rng, 60))
    long_text = generate_text(rng, 40_000)
    excerpts = (
        " ".join(passage[rng.randint(0, 30) : rng.randint(30, 60)]) for _ in range(60)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[1000:],
        "ha " * 40,
        "ha " * 14,
    ]
    texts += [
        f"{generate_text(rng, 9)}\n{excerpt}\t{generate_text(rng, rng.randint(0, 9))}"
        for excerpt in excerpts
    ]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(30)]
    texts += [" ".join(["w" * 70 + suffix] * 13) for suffix in "aab"]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (None, " ".join(passage)),
        (None, None),
        *[(-900, generate_text(rng, 30))] * 2,
    ]

    deduplicated = remove_repeated_substrings(
        documents(spark, rows), window, first_length, 20_000, rows_per_block
    ).collect()

    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, window), key=repr)


@pytest.mark.parametrize(
    ("gigabytes", "hops"), [(1, 1), (64, 1), (1_000, 2), (100_000, 2)]
)
def test_lookup_request_fan_out_is_bounded_at_any_scale(gigabytes, hops):
    hashes = np.sort(
        np.random.default_rng(17).integers(2**64, size=600_000, dtype=np.uint64)
    )
    route = Route.to(64 * gigabytes)
    requests = route.questions(0, route.targets(hashes), hashes.astype(np.uint32), None)
    assert route.hops == hops and len(requests) <= route.fan_out <= MAX_ROWS_PER_SENDER


def test_reports_removed_spans_and_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, "a b c\n\nd"), (2, " x\n a  b c\ty a b c"), (3, None), (4, "a b c")]
    docs = add_conflicting_columns(
        documents(spark, rows), "block", "bucket", "n_removed", "carried_0"
    )
    deduplicated = remove_repeated_substrings(docs, 3)
    assert deduplicated.columns == [
        "doc_id",
        "text",
        "block",
        "bucket",
        "carried_0",
        "a.b",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert [
        (row.text, row.block, list(map(tuple, row.removed)))
        for row in sorted(deduplicated.collect())
    ] == [
        ("a b c\n\nd", "mine", []),
        (" x\n y ", "mine", [(1, 3), (5, 3)]),
        (None, "mine", []),
        ("", "mine", [(0, 3)]),
    ]


def test_handles_empty_input_and_null_or_empty_text(spark):
    assert remove_repeated_substrings(documents(spark, []), 13).collect() == []
    assert remove_repeated_substrings(
        documents(spark, [(1, None)]), 3, rows_per_block=3
    ).collect() == [(1, None, 0, 0, [])]
    assert find_longest_repeats(documents(spark, [(1, None), (2, "")])).collect() == []


def test_window_length_doubles_until_no_candidates_remain(spark):
    words = [f"w{index}" for index in range(40)]
    rows = [
        (doc_id, " ".join(words[:size]) + f" own{doc_id}")
        for doc_id, size in enumerate([40, 35, 31, 8, 7])
    ]
    assert dict(find_longest_repeats(documents(spark, rows)).collect()) == {
        0: 32,
        1: 32,
        2: 16,
        3: 8,
    }


def test_sample_data_matches_reference_sql_and_shuffles_text_once(spark, sample_dir):
    result = queries.substring_dedup(spark, sample_dir)
    assert (
        diff_results(
            result.toArrow(), run_sql_on_documents(SUBSTRING_DEDUP_SQL, sample_dir)
        )
        == ""
    )
    assert get_physical_plan(result).count("ReusedExchange (") == 3

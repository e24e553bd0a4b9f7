import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from fieldstream.llm import queries
from fieldstream.llm.corpus import LABELS
from fieldstream.llm.quality import fit_quality, extract_text_features
from fieldstream.sources.data_folder import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def corrupt_text(rng, text):
    """Return a deliberately corrupted version of the text to use as synthetic low-quality test data."""
    words = split_words(text)
    numbers = " ".join(map(str, range(len(words))))
    return rng.choice(
        [text.upper(), " # ".join(words), " ".join(words[:2] * 40), numbers]
    )


@pytest.mark.parametrize("good_share", [0.4, 0.85])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark, good_share
):
    rng = random.Random(6)
    n_good = int(1500 * good_share)
    texts = [generate_text(rng, rng.randint(40, 200)) for _ in range(1500)]
    docs = documents(
        spark,
        enumerate(
            texts[:n_good] + [corrupt_text(rng, text) for text in texts[n_good:]]
        ),
    )

    model = fit_quality(docs, docs.filter("doc_id < 300"), max_positives=250)

    assert model.prior == pytest.approx(good_share, abs=0.07)
    assert docs.filter((model.score() >= 0.3) != (col("doc_id") < n_good)).count() <= 15


def test_detects_low_quality_documents_anywhere_in_large_corpus(spark):
    rng = random.Random(8)
    good_texts = [generate_text(rng, 40) for _ in range(1000)]
    # Give the synthetic, deliberately corrupted texts the IDs that hash-based sampling would select last.
    texts = good_texts * 16 + [text.upper() for text in good_texts[:400]]
    ids = [row.id for row in spark.range(len(texts)).orderBy(xxhash64("id")).collect()]
    rows = list(zip(ids, texts))

    model = fit_quality(documents(spark, rows), documents(spark, rows[:2000]))

    assert documents(spark, rows[-400:]).filter(model.score() >= 0.3).count() == 0
    assert documents(spark, rows[:1000]).filter(model.score() < 0.3).count() == 0


def test_text_features_are_independent_of_batching():
    batch_features = extract_text_features(pa.array(EDGE_CASE_TEXTS))
    assert np.array_equal(
        batch_features,
        np.vstack(
            [
                extract_text_features(pa.array([text], pa.string()))
                for text in EDGE_CASE_TEXTS
            ]
        ),
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark):
    rng = random.Random(7)
    prefix = generate_text(rng, 20_000)
    rows = list(
        enumerate(
            [generate_text(rng, 60) for _ in range(200)]
            + [generate_text(rng, 60).upper() for _ in range(40)]
        )
    )
    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, prefix, prefix + prefix.upper() * 3]
    ]
    docs = add_conflicting_columns(
        documents(spark, rows + rows[:5] + edge_case_rows),
        "features",
        "margin",
        "score",
    )
    model = fit_quality(
        docs, documents(spark, [*rows[:100], *rows[:5], (None, None), (999, None)])
    )
    scores = [
        row[0]
        for row in documents(spark, edge_case_rows).select(model.score()).collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-1] < 0.3 < scores[-2]


def test_rejects_nothing_without_trusted_documents(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "a"), (2, None)])
    assert [
        row[0] for row in docs.select(fit_quality(docs, empty_docs).score()).collect()
    ] == [0.5, 0.5]
    assert (
        empty_docs.select(fit_quality(empty_docs, empty_docs).score()).collect() == []
    )


def test_predicts_held_out_labels_on_sample_data(spark, large_sample_dir):
    scored = queries.quality_scores(spark, large_sample_dir)
    assert scored.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out = scored.filter("held_out").join(
        read_table(spark, large_sample_dir, LABELS), "doc_id"
    )
    positive_rate = dict(held_out.groupBy("quality").avg("predicted").collect())
    assert positive_rate[1] > 0.99 and positive_rate[0] < 0.05

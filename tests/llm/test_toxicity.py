import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fieldstream.llm import queries
from fieldstream.llm.corpus import LABELS
from fieldstream.llm.string_kernel import GAP_DECAY, MAX_GAPS, fit_svm, kernel_matrix
from fieldstream.llm.toxicity import ToxicityModel, fit_toxicity
from fieldstream.sources.data_folder import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.physical import get_physical_plan

# Mild insults used to build synthetic test sentences.
INSULTS = ["dunderhead", "nitwit", "blockhead", "halfwit"]


def subsequences(word: bytes) -> Counter:
    symbols = ["start", *word, "end"]
    weights = Counter()
    for positions in combinations(range(len(symbols)), 3):
        if (gaps := positions[2] - positions[0] - 2) <= MAX_GAPS:
            weights[tuple(symbols[position] for position in positions)] += (
                GAP_DECAY**gaps
            )
    return weights


def cosine_similarity(left: str, right: str) -> float:
    words = left.encode(), right.encode()
    left_weights, right_weights = map(subsequences, words)
    norms = (
        max(math.hypot(*subsequences(bytes(range(len(word)))).values()), 1)
        for word in words
    )
    return sum(
        left_weights[key] * right_weights[key] for key in left_weights
    ) / math.prod(norms)


def scores(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts)).select(model.score()).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    clean_texts = [generate_text(rng, 12) for _ in range(400)] + [
        "with a block of wood under his head",
        "half of it",
        *EDGE_CASE_TEXTS,
    ]
    toxic_texts = [
        f"{generate_text(rng, 5)} {rng.choice(INSULTS)} {generate_text(rng, 5)}"
        for _ in range(80)
    ] + [None]
    rows = list(enumerate(clean_texts + toxic_texts))
    labels = [(doc_id, int(doc_id >= len(clean_texts))) for doc_id, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, *rows[-3:], (None, "no id")]),
        "toxic",
        "word",
        "sentence",
    )
    return fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))


def test_kernel_matrix_matches_reference_implementation():
    words = ["nitwit", "nittwit", "a", "", "banana", "naïve", "witness", "x" * 30]
    expected = [
        [cosine_similarity(word, landmark) for landmark in words[:6]] for word in words
    ]
    assert np.allclose(
        kernel_matrix(pa.array(words), pa.array(words[:6])), expected, atol=1e-6
    )


def test_svm_is_exact_when_all_words_are_landmarks():
    words = pa.array([*INSULTS, "head", "with", "knit", "block"])
    signs = np.repeat([1, -1], 4)
    costs = np.full(8, 5.0)
    svm = fit_svm(words, signs, costs, words)
    margins = svm.margins(words)
    # At the optimum of the squared hinge loss, each dual coefficient is proportional to its word's margin violation.
    dual_coefs = costs * signs * np.maximum(1 - signs * margins, 0)
    assert np.allclose(
        kernel_matrix(words, words) @ dual_coefs + svm.bias, margins, atol=1e-3
    )
    assert abs(dual_coefs.sum()) < 1e-3


def test_detects_obfuscated_insults(spark, model):
    obfuscated = ["NITWIT!", "«nitwit»", "nitxwit", "dunnderheaad", "dundrhead"]
    obfuscated += ["blo*ckhead", "h.a.l.f.w.i.t", "n i t w i t"]
    toxicity_scores = scores(
        spark, model, [f"bake limo, {word} rase." for word in obfuscated]
    )
    assert [
        word for word, score in zip(obfuscated, toxicity_scores) if score < 0.3
    ] == []


def test_accepts_clean_and_edge_case_texts_and_flags_insult_at_end_of_long_text(
    spark, model
):
    long_text = generate_text(random.Random(9), 100_000)
    *clean_scores, toxic_score = scores(
        spark,
        model,
        [*EDGE_CASE_TEXTS, "a block of wood", long_text, f"{long_text} halfwit"],
    )
    assert 0 <= min(clean_scores) and max(clean_scores) < 0.3 < toxic_score <= 1


def test_flags_single_insult_under_lenient_calibration_and_evaluates_udf_once(
    spark, model
):
    lenient_model = ToxicityModel(model.machine, (1.0, 9.0, -5.0))
    assert (
        scores(spark, lenient_model, ["bake nitwit"])[0]
        >= 0.3
        > scores(spark, lenient_model, ["bake"])[0]
    )
    assert (
        get_physical_plan(
            documents(spark, [(1, "a")]).filter(lenient_model.score() < 0.3)
        ).count("in_slices(")
        == 1
    )


def test_flags_nothing_when_training_data_is_missing_a_class(spark):
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, toxic int")
    for docs in (documents(spark, []), documents(spark, [(1, "nitwit")])):
        assert max(scores(spark, fit_toxicity(docs, labels), ["nitwit", None])) < 0.3


def test_predicts_held_out_labels_on_sample_data(spark, large_sample_dir):
    scored = queries.toxicity_scores(spark, large_sample_dir)
    held_out = scored.filter("held_out").join(
        read_table(spark, large_sample_dir, LABELS), "doc_id"
    )
    positive_rate = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.03


@pytest.mark.parametrize("frequent_forms", [320, 900])
def test_learns_rare_insults_alongside_many_frequent_ones(spark, frequent_forms):
    rng = random.Random(12)
    # Use random strings as synthetic insults. The rare ones simulate a low-resource language.
    frequent_insults = [
        "".join(rng.choices("qxzjwv", k=7)) for _ in range(frequent_forms)
    ]
    rare_insults = ["".join(rng.choices("бвгджзклмнпрст", k=7)) for _ in range(30)]
    toxic_texts = [
        f"{generate_text(rng, 10)} {insult}"
        for insult in frequent_insults * 3 + rare_insults * 2
    ]
    clean_words = ["".join(rng.choices("бвгджзклмнпрст", k=7)) for _ in range(100)]
    docs = documents(
        spark,
        enumerate(
            toxic_texts
            + [f"{generate_text(rng, 60)} {word}" for word in clean_words * 30]
        ),
    )
    labels = docs.select(
        "doc_id", (col("doc_id") < len(toxic_texts)).cast("int").alias("toxic")
    )

    is_flagged = fit_toxicity(docs, labels).score() >= 0.3

    assert (
        documents(spark, enumerate(frequent_insults + rare_insults))
        .filter(~is_flagged)
        .count()
        == 0
    )
    assert docs.filter(is_flagged & (col("doc_id") >= len(toxic_texts))).count() == 0

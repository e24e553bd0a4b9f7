"""Detect insults, including obfuscated ones, with a string-kernel support vector machine (SVM).

A sentence is as toxic as its most toxic word, and a text is scored by its top two words, so an insult isn't diluted by
a long document. Training uses multiple-instance learning on labelled sentences: every word of a clean sentence must
fall on one side of the margin, and the most indicative word of a toxic sentence, its witness, on the other (Andrews,
Tsochantaridis and Hofmann, 2002). For longer texts, a clean label applies to every sentence, while a toxic label
applies only to the sentences with the strongest evidence of toxicity.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    first,
    greatest,
    left,
    lit,
    row_number,
    struct,
)

from fieldstream.functions.columns import ColumnOrName
from fieldstream.llm.batches import (
    byte_slices,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    make_sliced_udf,
    to_string_array,
    sanitize_text,
)
from fieldstream.llm.sampling import sample_documents
from fieldstream.llm.string_kernel import WordMachine, fit_svm
from fieldstream.llm.words import is_whitespace, find_mask_runs
from fieldstream.scratch import temporary_stages

_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
# Longer words are still scored, but are excluded from training to bound the size of the kernel matrix.
_MAX_TRAINING_WORD_LENGTH = 40
_STEM_LENGTH = 5
_DEFAULT_CALIBRATION = (4.0, 1.0, 0.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Training set size limits and SVM hyperparameters."""

    texts_per_class: int = 8000
    sentences_per_toxic_text: int = 2
    landmarks: int = 768
    # Hard negative mining: each refit adds the clean words that the current SVM scores as most toxic.
    refits: int = 4
    clean_words_per_refit: int = 1000
    cost: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    machine: WordMachine
    # Log-odds coefficients for a text's highest and second-highest margins, followed by the intercept.
    calibration: tuple[float, float, float] = _DEFAULT_CALIBRATION

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return a toxicity score from 0 to 1 that depends only on the full text. Null is treated as empty.

        A single word beyond the margin scores at least 0.5, even if every toxic training text had several.
        """
        margins = self.worst_margins(text)
        worst_weight, second_weight, intercept = self.calibration
        log_odds = (
            worst_weight * margins["worst"]
            + second_weight * margins["second"]
            + intercept
        )
        return 1 / (
            1
            + exp(-greatest(log_odds, _DEFAULT_CALIBRATION[0] * (margins["worst"] - 1)))
        )

    def worst_margins(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of a text's two highest word margins, `worst` and `second`, clipped to [-1, 1]."""

        def compute_top_two_margins(texts: pa.Array) -> pa.Array:
            tokenised = _TokenisedTexts(texts)
            margins = self.machine.margins(tokenised.words.dictionary).clip(-1, 1)[
                tokenised.words.indices.to_numpy()
            ]
            text_ids = tokenised.owners[margins > -1]
            margins = margins[margins > -1]
            order = np.lexsort((-margins, text_ids))
            rank = np.arange(len(order)) - np.searchsorted(
                text_ids[order], text_ids[order]
            )
            top_margins = np.full((2, len(texts)), -1.0)
            top_margins[rank[rank < 2], text_ids[order[rank < 2]]] = margins[
                order[rank < 2]
            ]
            return pa.StructArray.from_arrays(list(top_margins), ["worst", "second"])

        return make_sliced_udf(
            lambda: compute_top_two_margins, "worst double, second double"
        )(sanitize_text(text))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the sentences or longer texts in `docs` whose `doc_id` has `toxic` set to 1 or 0 in `labels`.

    Word counting and hard negative mining run in Spark. The solver receives every witness from the sampled texts,
    and as many clean words as `config` allows.

    Null ids, null labels, and null or empty texts are ignored; long texts are not truncated. An id with both labels
    counts towards both classes, and ties between words are broken lexicographically. If either class has no words,
    as with an empty table, the model classifies every text as clean. Other columns are ignored.
    """
    toxic_df, clean_df = (
        sample_documents(
            docs, config.texts_per_class, labels.filter(col("toxic") == label)
        ).select(
            col("doc_id").cast("bigint"),
            sanitize_text().alias("text"),
            lit(label == 1).alias("toxic"),
        )
        for label in (1, 0)
    )
    sample = toxic_df.unionByName(clean_df)
    schema = "word string, doc_id bigint, sentence bigint, clean_texts bigint"
    with temporary_stages(docs.sparkSession) as stage:
        occurrences = stage(sample.mapInArrow(_extract_word_occurrences, schema))
        vocabulary = stage(_with_toxicity_ratio(occurrences))
        witnesses = _select_toxic_keywords(occurrences, vocabulary, config)
        clean_words = vocabulary.filter("clean_texts > 0").select("word", "clean_texts")
        svm, negatives, priority = WordMachine.constant(-1.0), {}, col("clean_texts")
        for _ in range(config.refits if witnesses else 0):
            ranked = clean_words.withColumn("urgency", priority).orderBy(
                desc("urgency"), "word"
            )
            negatives |= {
                row.word: row.clean_texts
                for row in ranked.take(config.clean_words_per_refit)
            }
            svm = _refit_svm(svm, witnesses, negatives, config) if negatives else svm
            priority = _word_margin(svm)
    model = ToxicityModel(svm)
    return _calibrate(model, sample) if negatives else model


class _TokenisedTexts:
    """Texts split into lower-case runs of letters, each with its text index and starting byte offset.

    Runs separated only by symbols or digits, and sequences of single letters, are also emitted as one joined word,
    since these are the most common ways to obfuscate an insult.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = data, offsets = flatten_bytes(pc.utf8_lower(texts))
        is_letter = _IS_LETTER[data]
        starts, ends = find_mask_runs(is_letter, offsets)
        text_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
        letters = data[is_letter]
        word_offsets = lengths_to_offsets(ends - starts)

        is_single = ends - starts <= 1 + (data[starts] >= 0xC0)
        space_follows = np.logical_or.reduceat(is_whitespace(data), starts)
        joins_previous = np.zeros(len(starts) + 1, bool)
        joins_previous[1:-1] = (text_ids[1:] == text_ids[:-1]) & (
            ~space_follows[:-1] | is_single[1:] & is_single[:-1]
        )
        group_starts = np.flatnonzero(~joins_previous)
        is_multi_run = np.diff(group_starts) > 1
        joined = to_string_array(letters, word_offsets[group_starts]).filter(
            is_multi_run
        )
        group_starts = group_starts[:-1][is_multi_run]

        self.words = pa.concat_arrays(
            [to_string_array(letters, word_offsets), joined]
        ).dictionary_encode()
        self.owners = np.concatenate([text_ids, text_ids[group_starts]])
        self.starts = np.concatenate([starts, starts[group_starts]])

    def sentences(self) -> np.ndarray:
        """Return each word's sentence index within its text."""
        data = self.data
        breaks = np.flatnonzero(
            _IS_SENTENCE_END[data[:-1]] & is_whitespace(data[1:])
            | (data[:-1] == ord("\n"))
        )
        return (
            np.searchsorted(breaks, self.starts)
            - np.searchsorted(breaks, self.offsets)[self.owners]
        )


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's first occurrence per toxic text, and its clean-text count per slice (with a null `doc_id`)."""
    for batch in batches:
        for rows in byte_slices(batch["text"]):
            doc_ids, texts, toxic = batch[rows].columns
            tokenised = _TokenisedTexts(texts)
            words = tokenised.words.dictionary
            codes = tokenised.words.indices.to_numpy()
            _, first_indices = np.unique(
                tokenised.owners * len(words) + codes, return_index=True
            )
            in_toxic = toxic.to_numpy(zero_copy_only=False)[
                tokenised.owners[first_indices]
            ]
            toxic_indices = first_indices[in_toxic]
            clean_codes, clean_counts = np.unique(
                codes[first_indices[~in_toxic]], return_counts=True
            )
            null_ids = pa.nulls(len(clean_codes), pa.int64())
            occurrences = pa.record_batch(
                {
                    "word": words.take(
                        np.concatenate([codes[toxic_indices], clean_codes])
                    ),
                    "doc_id": pa.concat_arrays(
                        [doc_ids.take(tokenised.owners[toxic_indices]), null_ids]
                    ),
                    "sentence": np.pad(
                        tokenised.sentences()[toxic_indices], (0, len(clean_codes))
                    ),
                    "clean_texts": np.pad(clean_counts, (len(toxic_indices), 0)),
                }
            )
            yield occurrences.filter(
                pc.less_equal(
                    pc.utf8_length(occurrences["word"]), _MAX_TRAINING_WORD_LENGTH
                )
            )


def _with_toxicity_ratio(occurrences: DataFrame) -> DataFrame:
    """Compute each word's ratio of toxic to clean texts, smoothed by its stem's ratio to handle rare inflections."""
    counts = occurrences.groupBy("word").agg(
        F.count("doc_id").alias("toxic_texts"),
        F.sum("clean_texts").alias("clean_texts"),
    )
    stem_window = Window.partitionBy(left("word", lit(_STEM_LENGTH)))
    stem_ratio = F.sum("toxic_texts").over(stem_window) / (
        F.sum("clean_texts").over(stem_window) + 1
    )
    return counts.withColumn(
        "evidence", (col("toxic_texts") + stem_ratio) / (col("clean_texts") + 1)
    )


def _select_toxic_keywords(
    occurrences: DataFrame, vocabulary: DataFrame, config: TrainingConfig
) -> dict[str, int]:
    """Return the witness words of the toxic sentences with their sentence counts, most frequent first."""
    evidence = vocabulary.filter("toxic_texts > 0").select("word", "evidence")
    candidates = occurrences.filter("doc_id IS NOT NULL").join(evidence, "word")
    sentences = candidates.groupBy("doc_id", "sentence").agg(
        F.max(struct("evidence", "word")).alias("witness")
    )
    doc_window = Window.partitionBy("doc_id").orderBy(desc("witness"))
    is_toxic = (row_number().over(doc_window) <= config.sentences_per_toxic_text) & (
        3 * col("witness.evidence") >= first("witness.evidence").over(doc_window)
    )
    witness_counts = (
        sentences.withColumn("toxic", is_toxic)
        .filter("toxic")
        .groupBy("witness.word")
        .count()
    )
    return dict(witness_counts.orderBy(desc("count"), "word").collect())


def _refit_svm(
    svm: WordMachine,
    witnesses: dict[str, int],
    negatives: dict[str, int],
    config: TrainingConfig,
) -> WordMachine:
    """Fit a new SVM whose landmarks are witnesses and the clean words that the previous SVM scores highest."""
    # Augment each witness with variants that have a symbol inserted, so the SVM learns to rely on gapped matches.
    obfuscated = {
        f"{word[:position]}*{word[position:]}": count / len(word) ** 2
        for word, count in witnesses.items()
        for position in range(1, len(word))
    }
    clean_words = pa.array(negatives, pa.string())
    hard_negatives = clean_words.take(
        np.argsort(-svm.margins(clean_words), kind="stable")
    )
    toxic_landmarks = _greedy_ngram_cover(
        list(witnesses), config.landmarks - min(len(clean_words), config.landmarks // 3)
    )
    landmarks = pa.concat_arrays(
        [pa.array(toxic_landmarks, pa.string()), hard_negatives]
    )[: config.landmarks]
    counts = np.array([*witnesses.values(), *obfuscated.values(), *negatives.values()])
    labels = np.where(np.arange(len(counts)) < len(counts) - len(negatives), 1, -1)
    words = pa.array([*witnesses, *obfuscated, *negatives])
    return fit_svm(words, labels, config.cost * np.sqrt(counts), landmarks)


def _greedy_ngram_cover(words: list[str], limit: int) -> list[str]:
    """Greedily select at most `limit` words to maximise character trigram coverage.

    A word with no overlap with any landmark can't be learnt, so taking only the most frequent words is not enough.
    """
    if len(words) <= limit:
        return words
    trigrams = [{f" {word} "[i : i + 3] for i in range(len(word))} for word in words]
    uncovered = Counter(
        trigram for word_trigrams in trigrams for trigram in word_trigrams
    )
    selected = []
    # Lazy greedy: gains only decrease, so a word that still ranks first with its recomputed gain is the best choice.
    heap = [(-np.inf, index) for index in range(len(words))]
    while len(selected) < limit:
        priority, index = heapq.heappop(heap)
        if (
            current_priority := -sum(uncovered[trigram] for trigram in trigrams[index])
        ) > priority:
            heapq.heappush(heap, (current_priority, index))
            continue
        selected.append(words[index])
        for trigram in trigrams[index]:
            del uncovered[trigram]
    return selected


def _word_margin(svm: WordMachine) -> Column:
    return make_sliced_udf(
        lambda: lambda words: pa.array(svm.margins(words)), "double"
    )("word")


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit Platt scaling on binned margins, regularised towards the default calibration."""
    margins = sample.select("toxic", model.worst_margins().alias("margins"))
    bin_cols = [
        F.round(f"margins.{name}", 1).alias(name) for name in ("worst", "second")
    ]
    grid = np.array(
        sorted(margins.groupBy(*bin_cols, "toxic").count().collect()), np.float64
    )
    features = np.column_stack([grid[:, :2], np.ones(len(grid))])
    labels = grid[:, 2]
    counts = grid[:, 3]
    weights = np.zeros(3)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (counts * (probs - labels)) + weights - model.calibration
        )
        weights -= np.linalg.solve(
            features.T * (counts * probs * (1 - probs)) @ features + np.eye(3), gradient
        )
    return ToxicityModel(model.machine, tuple(weights.tolist()))

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fieldstream.llm import queries
from fieldstream.llm.corpus import read_documents
from fieldstream.llm.trie import DoubleArrayTrie
from fieldstream.llm.unigram import UnigramModel
from fieldstream.llm.vocabulary import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.read(queries.SENTENCE_PIECE_FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(vocabulary_path(queries.SENTENCE_PIECE_FILE))
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("ab\x00é", min_size=1, max_size=4).map(str.encode)),
    st.text("ab\x00é").map(str.encode),
)
def test_trie_finds_all_occurrences_of_every_key(keys, text):
    values = {key: index for index, key in enumerate(keys)}
    matches = DoubleArrayTrie.of(values).matches(
        np.frombuffer(text, np.uint8), len(text) - np.arange(len(text))
    )
    assert {
        (start, length, value)
        for length, *match_arrays in matches
        for start, value in zip(*match_arrays)
    } == {
        (start, len(key), values[key])
        for key in keys
        for start in range(len(text))
        if text.startswith(key, start)
    }


def test_encoding_finds_highest_scoring_segmentation(model, library):
    piece_to_id = {
        library.id_to_piece(piece_id): piece_id
        for piece_id in range(259, library.get_piece_size())
    }

    def compute_best_score(text):
        normalized = f" {text}".replace(" ", "▁")
        best_scores = [0.0]
        for end in range(1, len(normalized) + 1):
            suffix_pieces = (
                (start, piece_to_id.get(normalized[start:end])) for start in range(end)
            )
            candidate_scores = [
                best_scores[start] + model.scores[piece_id]
                for start, piece_id in suffix_pieces
                if piece_id
            ]
            best_scores.append(
                max([*candidate_scores, best_scores[-1] + model.fallback_score])
            )
        return best_scores[-1]

    def score_piece(piece_id):
        if not library.is_byte(piece_id):
            return model.scores[piece_id]
        return (
            0
            if 0x80 <= int(library.id_to_piece(piece_id)[1:-1], 16) < 0xC0
            else model.fallback_score
        )

    rng = random.Random(11)
    texts = [
        "The quick brown fox",
        "   indented\tand\n\nunbelievably  spaced ",
        "𓀀 日本語 ñandú",
        "a" * 99,
    ]
    texts += [generate_text(rng, 12) for _ in range(50)]
    for text, ids in zip(texts, model.encode_batch(pa.array(texts)).to_pylist()):
        assert sum(map(score_piece, ids)) == pytest.approx(compute_best_score(text))
        assert library.decode(ids) == text


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁a\n"), min_size=1, max_size=5))
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode_batch(model.encode_batch(pa.array(texts))).to_pylist() == texts


def test_edge_case_long_and_duplicate_rows_round_trip_on_spark(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(12), 100_000), "one"]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids", "round_trips"
    )
    decoded = docs.withColumn("ids", model.encode()).select(model.decode())
    assert [row[0] for row in decoded.collect()] == [text or "" for text in texts]
    assert documents(spark, []).select(model.encode()).collect() == []


def test_decode_handles_null_control_and_invalid_ids(spark, model, library):
    rows = [
        (None,),
        ([1, *library.encode("rain"), 2],),
        ([library.piece_to_id("<0xFF>"), 0, -5, 99_999, None],),
    ]
    decoded = spark.createDataFrame(rows, "ids array<int>").select(model.decode())
    assert [row[0] for row in decoded.collect()] == ["", "rain", "�" + " ⁇ " * 4]


def test_sample_data_decodes_with_sentencepiece_and_has_comparable_token_count(
    spark, sample_dir, library
):
    rows = (
        queries.sentence_pieces(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(row.round_trips and library.decode(row.ids) == row.text for row in rows)
    assert sum(row.n_pieces for row in rows) < 1.02 * sum(
        len(library.encode(row.text)) for row in rows
    )

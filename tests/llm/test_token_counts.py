import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldstream.llm import queries
from fieldstream.llm.__main__ import main
from fieldstream.llm.batches import byte_slices
from fieldstream.llm.corpus import read_documents
from fieldstream.llm.token_counts import count_tokens
from fieldstream.llm.vocabulary import Vocabulary, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.physical import get_physical_plan

EDGE_CASE_FRAGMENTS = [*"ab1.'sé \n\t\r\x85\xa0\x1c 　▁日́", " ", " ", "<|endoftext|>"]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=8,
)


@pytest.mark.parametrize(
    ("name", "cutting"),
    [
        ("byte_bpe_50k.json", "before_blank"),
        ("word_bpe_49k.json", "before_blank"),
        ("piece_bpe_32k.model", "drop_space"),
    ],
)
def test_pre_splitting_preserves_token_counts(name, cutting):
    path = str(vocabulary_path(name))
    reference_tokenizer = (
        Tokenizer.from_file(path)
        if name.endswith(".json")
        else SentencePieceProcessor(model_file=path)
    )
    encoder = Vocabulary.read(name).encoder()
    assert encoder.cutting == cutting

    @settings(max_examples=400, deadline=None, database=None)
    @given(EDGE_CASE_TEXTS_STRATEGY)
    def assert_counts_match(texts):
        assert encoder.counts(pa.array(texts)).tolist() == [
            len(reference_tokenizer.encode(text)) for text in texts
        ]

    assert_counts_match()


def test_pre_splitting_is_disabled_for_vocabulary_with_multi_word_tokens(tmp_path):
    tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    tokenizer.add_tokens(["sugar cane"])
    tokenizer.save(str(tmp_path / "phrases.json"))
    encoder = Vocabulary.read("phrases.json", str(tmp_path)).encoder()
    assert encoder.cutting == "never"
    assert encoder.counts(pa.array(["sugar cane", ""])).tolist() == [1, 0]


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["a" * 10] * 90 + ["b" * 100] * 9)
    sizes = [
        sum(map(len, texts[row_slice].to_pylist()))
        for row_slice in byte_slices(texts, 500)
    ]
    assert sum(sizes) == 1800 and sizes == pytest.approx([450] * 4, abs=99)


def test_counts_tokens_for_edge_case_long_and_duplicate_rows(
    spark, byte_pairs, library_ids
):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 200_000), "one"]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens", "N_BYTES", "ids"
    )
    token_counts = count_tokens(docs, byte_pairs)
    assert [(row.n_bytes, row.n_tokens, row.ids) for row in token_counts.collect()] == [
        (len((text or "").encode()), len(library_ids(text)), "mine") for text in texts
    ]
    assert count_tokens(documents(spark, []), byte_pairs).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, byte_pairs, library_ids
):
    malformed_docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(malformed_docs, byte_pairs).first().n_tokens == len(
        library_ids("a�b")
    )


def test_sample_data_counts_match_reference_tokenizer_without_shuffle(
    spark, sample_dir, library_ids
):
    token_counts = queries.token_counts(spark, sample_dir)
    expected_counts = {
        row.doc_id: len(library_ids(row.text))
        for row in read_documents(spark, sample_dir).collect()
    }
    assert {
        row.doc_id: (row.n_tokens, row.over_limit) for row in token_counts.collect()
    } == {
        doc_id: (n_tokens, n_tokens > 512)
        for doc_id, n_tokens in expected_counts.items()
    }
    assert "Exchange" not in get_physical_plan(token_counts)


def test_cli_counts_tokens_with_sentencepiece_model(spark, sample_dir, tmp_path):
    main(
        [
            "token-counts",
            sample_dir,
            "--tokenizer",
            "piece_bpe_32k.model",
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(vocabulary_path("piece_bpe_32k.model"))
    )
    rows = (
        spark.read.parquet(str(tmp_path / "counts"))
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert rows and all(
        row.n_tokens == len(reference_tokenizer.encode(row.text)) for row in rows
    )

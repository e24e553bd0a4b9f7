import random
import zlib
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from fieldstream.llm import queries
from fieldstream.llm.corpus import read_documents
from fieldstream.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def validate_and_sort_pieces(pieces, max_length):
    """Return the pieces sorted by sequence and offset, asserting each sequence is contiguous and within max_length."""
    rows = sorted(pieces.collect(), key=lambda row: (row.sequence_id, row.offset))
    for _, sequence in groupby(rows, lambda row: row.sequence_id):
        next_offset = 0
        for row in sequence:
            assert row.offset == next_offset and row.length > 0
            next_offset += row.length
        assert next_offset <= max_length
    return rows


@pytest.mark.parametrize("seed", range(30))
def test_optimal_cuts_match_brute_force_minimum_cost(seed):
    rng = random.Random(seed)
    positions = [0, *np.cumsum([rng.randint(1, 6) for _ in range(11)]).tolist()]
    penalty = {position: rng.choice([0, 2, 9, 30]) for position in positions}

    def compute_cost(cuts):
        fits = all(stop - start <= 10 for start, stop in pairwise(cuts))
        return (
            sum(10 - (stop - start) + penalty[stop] for start, stop in pairwise(cuts))
            if fits
            else float("inf")
        )

    candidates = (
        [0, *inner, positions[-1]]
        for size in range(11)
        for inner in combinations(positions[1:-1], size)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalty.values()), 10)
    ) == min(map(compute_cost, candidates))


def test_packing_preserves_tokens_and_order_for_edge_case_rows(
    spark, byte_pairs, library_ids
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(60)),
    ]
    rows = [
        (None, "no id"),
        *((7 * index - 20, text) for index, text in enumerate(texts)),
        *[(999, "twice")] * 2,
    ]
    docs = add_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "shard", "ids", "offset"
    )
    config = PackingConfig(length=128, planned_tokens=2000)

    pieces = validate_and_sort_pieces(
        pack_documents(docs, byte_pairs, 1, config, shards=3), 128
    )

    assert np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist() == [
        token for _, text in rows for token in [*library_ids(text), 1]
    ]
    ids_by_doc = {
        doc_id: np.array([*library_ids(text), 1], "<u4") for doc_id, text in rows
    }
    for row in pieces:
        assert (
            ids_by_doc[row.doc_id][row.start : row.start + row.length].tobytes()
            == row.ids
        )
        assert row.doc_tokens == len(ids_by_doc[row.doc_id])
    assert (
        validate_and_sort_pieces(
            pack_documents(docs.repartition(5), byte_pairs, 1, config, shards=3), 128
        )
        == pieces
    )
    assert pack_documents(documents(spark, []), byte_pairs, 1).collect() == []


def test_documents_are_split_at_sentence_boundaries(spark, byte_pairs, library_ids):
    docs = documents(spark, [(1, " ".join(["The cane grows tall in the rain."] * 40))])
    pieces = validate_and_sort_pieces(
        pack_documents(docs, byte_pairs, 1, PackingConfig(length=50)), 50
    )
    assert {np.frombuffer(row.ids, "<u4")[-1] for row in pieces[:-1]} == set(
        library_ids(".")
    )


def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, byte_pairs, library_ids
):
    docs = documents(spark, [(1, "a b"), (2, "c d e"), (3, "f g h i j k l")])
    sequences = assemble_sequences(
        pack_documents(docs, byte_pairs, 1, PackingConfig(length=10)),
        pad_id=7,
        length=10,
    )
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), *row[2:])
        for row in sorted(sequences.collect())
    ] == [
        ([*library_ids("a b"), 1, *library_ids("c d e"), 1, 7, 7, 7], [3, 4], 3),
        ([*library_ids("f g h i j k l"), 1], [8], 0),
    ]


def test_sample_data_is_packed_with_low_padding_overhead(
    spark, sample_dir, library_ids
):
    ids_by_doc = {
        row.doc_id: [*library_ids(row.text), 1]
        for row in read_documents(spark, sample_dir).collect()
    }
    pieces = validate_and_sort_pieces(queries.packing(spark, sample_dir), 2048)
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    total_tokens = sum(row.length for row in pieces)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.985 * 2048 * len({row.sequence_id for row in pieces})

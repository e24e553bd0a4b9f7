"""Tests for quote parsing and reply threading. All messages are synthetic test data."""

import random

import pytest

from fieldstream.llm import queries
from fieldstream.llm.corpus import CONVERSATIONS
from fieldstream.llm.quotations import build_dialogues, link_replies, parse_message
from fieldstream.sources.data_folder import read_table
from tests.llm.corpora import add_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

THREAD = [
    "When do we cut the north field? The mill opens on Monday.",
    "> When do we cut\n> the NORTH field?\n\nAfter the rain stops.",
    "On Friday, Ana wrote:\n\n> The mill opens on Monday.\nThat is too early\nfor the trucks",
    "> > When do we cut the north field?\n>\n> After the rain stops.\nIt will rain all week.",
    ">for the trucks\nWe can hire more.",
    "Agreed.",
    "> Something that nobody here said.\nWho says so?",
]


def test_parses_quote_levels_and_attributions():
    body = "Ana wrote:\r\n> Am Montag schrieb Ben:\r\n> > One.\r\n> Two.\r\nI wrote:\r\n3 > 2"
    unquoted_text, levels, fingerprints, quotes = parse_message(body)
    assert (unquoted_text, levels) == ("I wrote:\r\n3 > 2", 2)
    assert [(level, size) for level, _, size in quotes] == [(1, 3), (2, 3)]
    assert fingerprints == parse_message(unquoted_text)[2]
    assert parse_message("  plain\n\n")[:2] == ("  plain\n\n", 0)


def test_quote_matching_ignores_case_symbols_and_unicode_form():
    [fingerprint] = parse_message("Größe_2 — «Ana’s» caña")[2]
    assert parse_message("> GRÖSSE ２, anas can\u0303a 🙂")[3] == [
        (1, fingerprint, len("grösse2anascaña".encode()))
    ]


@pytest.mark.parametrize("messages_per_stretch", [1, 16])
def test_dialogue_positions_match_brute_force_regardless_of_chunk_size(
    spark, messages_per_stretch
):
    rng, rows, expected = random.Random(16), [], []
    for conv_id, size in [(1, 200), (2, 20)]:
        positions, replied_to = {}, {None}
        for message_no in range(1, size + 1):
            parent = (
                rng.randint(
                    max(1, message_no - rng.choice([1, 1, 1, 4, 60])), message_no - 1
                )
                if message_no > 1
                else None
            )
            positions[message_no] = (
                (message_no, 0)
                if parent in replied_to
                else (positions[parent][0], positions[parent][1] + 1)
            )
            replied_to.add(parent)
            rows += [
                (conv_id, message_no, "user", f"> Point {parent}.\nPoint {message_no}.")
            ] * rng.choice([1, 1, 3])
            expected.append((conv_id, message_no, parent, *positions[message_no]))
    linked = link_replies(spark.createDataFrame(rows, SCHEMA), messages_per_stretch)
    assert (
        sorted(
            linked.select(
                "conv_id", "message_no", "reply_to", "dialogue", "position"
            ).collect()
        )
        == expected
    )


def test_groups_interleaved_replies_into_dialogues_and_strips_quotes(spark):
    rows = [(1, 10 * index, "user", text) for index, text in enumerate(THREAD)]
    rows += [
        (2, 0, "user", "Hello."),
        (2, 1, "assistant", "> After the rain stops.\nOther thread."),
    ]
    linked = link_replies(
        add_conflicting_columns(
            spark.createDataFrame(rows, SCHEMA), "body", "reply_to", "place"
        )
    )

    dialogues = build_dialogues(linked).orderBy("conv_id", "dialogue").collect()

    assert [
        [(message.content, message.reply_to) for message in row.messages]
        for row in dialogues
    ] == [
        [
            (THREAD[0], None),
            ("After the rain stops.", 1),
            ("It will rain all week.", 2),
        ],
        [
            ("That is too early\nfor the trucks", 1),
            ("We can hire more.", 3),
            ("Agreed.", 5),
            ("Who says so?", 6),
        ],
        [("Hello.", None), ("Other thread.", 1)],
    ]
    assert [row.n_linked_by_quote for row in dialogues] == [2, 2, 0]


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [
        (1, turn, "user", f"> Point {turn - 2}. Regards.\nPoint {turn}.")
        for turn in range(1000)
    ]
    dialogues = build_dialogues(
        link_replies(spark.createDataFrame(rows, SCHEMA)), messages_per_part=100
    )
    parts = dialogues.orderBy("dialogue", "part").collect()
    assert max(part.n_messages for part in parts) == 100
    assert [message.turn for part in parts for message in part.messages] == [
        0,
        *range(1, 1000, 2),
        *range(2, 1000, 2),
    ]


def test_assigns_positions_to_edge_case_rows(spark):
    long_text = "Rain. " * 100_000
    rows = [
        (1, None, None, None),
        *[(1, 5, "user", "b")] * 2,
        (1, 5, "system", ""),
        (None, 0, "user", long_text),
    ]
    rows += [(None, 1, "user", ">" * 5000)]
    linked = link_replies(spark.createDataFrame(rows, SCHEMA)).orderBy(
        "conv_id", "position"
    )
    assert [row[:4] for row in linked.collect()] == [
        (None, 0, "user", long_text),
        (None, 1, "user", ""),
        (1, 5, "system", ""),
        (1, 5, "user", "b"),
        (1, None, None, ""),
    ]
    assert (
        build_dialogues(link_replies(spark.createDataFrame([], SCHEMA))).collect() == []
    )


def test_conversations_without_quotes_preserve_messages_and_turn_order(
    spark, sample_dir
):
    messages = queries.dialogues(spark, sample_dir).selectExpr(
        "conv_id", "inline(messages)"
    )
    actual = messages.select("conv_id", "position", "role", "content").collect()
    assert sorted(actual) == sorted(
        read_table(spark, sample_dir, CONVERSATIONS).collect()
    )

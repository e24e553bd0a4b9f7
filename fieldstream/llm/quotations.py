"""Reconstruct dialogues for chat training from threads whose messages quote each other.

In email and forums, arrival order doesn't identify the parent of a reply, but quotes do. Each quoted passage is
normalised, hashed and joined to the message where it first appeared. Quotes can then be stripped, since each reply is
placed right after its parent. No step collects a conversation into a single task, so conversation size is unbounded.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldstream.llm.batches import sanitize_text
from fieldstream.operators.numbering import with_row_numbers
from fieldstream.scratch import Stage, staged, temporary_stages
from fieldstream.sources.tasks import decode_files, map_records

MESSAGES_PER_CHUNK = 4096

_QUOTE_PREFIX = re.compile(r"(?: {0,3}>)*")
# Attribution lines that email clients put before a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r".{0,200}\b(?:wrote|schrieb(?: .{1,100})?|a écrit|escribió)\s?:\s*"
)
_SENTENCE_END = re.compile(r"[.!?。]\s|\n\s*\n")
_NON_ALNUM = re.compile(r"[\W_]+")
_ASCII_NON_ALNUM = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_PARSED_SCHEMA = "text string, depth int, said array<bigint>, quotes array<struct<level: int, digest: bigint, size: int>>"
_POSITIONS_SCHEMA = "conversation bigint, message_no bigint, dialogue bigint, position bigint, settled boolean"
_MESSAGE_IDENTITY_KEY = ["conversation", "message"]
_MESSAGE_NO_KEY = ["conversation", "message_no"]


def link_replies(
    messages: DataFrame, messages_per_chunk: int = MESSAGES_PER_CHUNK
) -> DataFrame:
    """Strip quotes from messages (`conv_id`, `turn`, `role`, `text`) and assign each message to a dialogue.

    `message_no` numbers a conversation's messages from 1 in turn order, and `reply_to` is the parent's number. The
    parent is the earlier message with the most quoted text at the outermost quote level, with ties going to the
    latest (`by_quote`). If no quote matches, the parent is the previous message. `quote_levels` is the maximum quote
    nesting depth. The first reply to a message continues its `dialogue` at the next `position`; any other reply
    starts a new dialogue, identified by that reply's number.

    Null text is treated as empty, and long text is parsed in full. Duplicate rows are removed. Null turns sort last,
    and equal turns are ordered by role and a hash. Rows with a null `conv_id` form one conversation, and null roles
    are preserved. Empty input returns no rows, and other columns are ignored. `messages_per_chunk` only bounds task
    memory.
    """
    # Hashing an integer is collision-free, and gives null ids a non-null join key.
    conversation_key = xxhash64("conv_id").alias("conversation")
    rows = messages.select(
        "conv_id", conversation_key, "turn", "role", sanitize_text().alias("body")
    )
    # Strip quotes before any shuffle, and stage the texts until their dialogue positions are known.
    keyed = rows.withColumn(
        "message", xxhash64(isnull("turn"), "turn", isnull("role"), "role", "body")
    )
    parsed = staged(
        decode_files(keyed, "body", lambda body: [parse_message(body)], _PARSED_SCHEMA)
    )
    with temporary_stages(messages.sparkSession) as stage:
        distinct = parsed.select(*_MESSAGE_IDENTITY_KEY, "turn", "role").distinct()
        numbered = with_row_numbers(
            distinct,
            ["conversation"],
            [col("turn").asc_nulls_last(), "role", "message"],
        )
        message_nos = stage(
            numbered.select(*_MESSAGE_IDENTITY_KEY, col("row_no").alias("message_no"))
        )
        with_quoted = message_nos.join(
            _match_quoted_messages(
                parsed.join(message_nos, _MESSAGE_IDENTITY_KEY), stage
            ),
            _MESSAGE_NO_KEY,
            "left",
        )
        previous_no = when(col("message_no") > 1, col("message_no") - 1)
        replies = stage(
            with_quoted.withColumn("reply_to", coalesce("quoted", previous_no))
        )
        positioned = staged(
            replies.join(
                _assign_dialogue_positions(replies, messages_per_chunk, stage),
                _MESSAGE_NO_KEY,
                "left",
            )
        )
    return (
        parsed.join(positioned, _MESSAGE_IDENTITY_KEY)
        .dropDuplicates(_MESSAGE_IDENTITY_KEY)
        .select(
            "conv_id",
            "turn",
            "role",
            "text",
            "message_no",
            "reply_to",
            isnotnull("quoted").alias("by_quote"),
            col("depth").alias("quote_levels"),
            coalesce("dialogue", "message_no").alias("dialogue"),
            coalesce("position", lit(0)).alias("position"),
        )
    )


def build_dialogues(linked: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Group `link_replies` output into one row per dialogue, with `messages` in reply order.

    Long dialogues are split into several parts.
    """
    message = struct(
        "position",
        "turn",
        "role",
        col("text").alias("content"),
        "message_no",
        "reply_to",
    )
    parts = linked.groupBy(
        "conv_id", "dialogue", floor(col("position") / messages_per_part).alias("part")
    )
    return parts.agg(
        count("*").alias("n_messages"),
        count_if("by_quote").alias("n_linked_by_quote"),
        sort_array(collect_list(message)).alias("messages"),
    )


def parse_message(body: str) -> tuple[str, int, list[int], list[tuple[int, int, int]]]:
    """Return the unquoted text, maximum quote depth, unquoted passage hashes and each quote's (level, hash, size)."""
    lines = _parse_quote_levels(body)
    passages = {
        (level, xxhash.xxh3_64_intdigest(passage) >> 1, len(passage))
        for level, block in groupby(lines, lambda line: line[0])
        for passage in _split_passages("\n".join(text for _, text in block))
        if passage
    }
    max_depth = max(level for level, _ in lines)
    unquoted_text = (
        "\n".join(text for level, text in lines if level == 0).strip()
        if max_depth
        else body
    )
    unquoted_hashes = sorted(digest for level, digest, _ in passages if level == 0)
    return (
        unquoted_text,
        max_depth,
        unquoted_hashes,
        sorted(passage for passage in passages if passage[0] > 0),
    )


def _parse_quote_levels(body: str) -> list[tuple[int, str]]:
    """Return (quote level, text) for each line, dropping attribution lines that introduce a deeper quote."""
    lines, next_level = [], 0
    for line in reversed(body.split("\n")):
        prefix = _QUOTE_PREFIX.match(line)[0]
        level = prefix.count(">")
        text = line[len(prefix) :]
        if not (next_level > level and _ATTRIBUTION.fullmatch(text)):
            lines.append((level, text))
        next_level = level if text.strip() else next_level
    return lines[::-1]


def _split_passages(block: str) -> Iterator[bytes]:
    """Split a block into normalised alphanumeric sentences (robust to re-wrapping) and lines (for one-line quotes)."""
    normalised = unicodedata.normalize("NFKC", block).casefold()
    return map(
        _strip_non_alnum, {*_SENTENCE_END.split(normalised), *normalised.split("\n")}
    )


def _strip_non_alnum(passage: str) -> bytes:
    """Remove non-alphanumeric characters. Most are ASCII, where `translate` is several times faster than the regex."""
    stripped = passage.encode().translate(None, _ASCII_NON_ALNUM)
    return (
        stripped
        if stripped.isascii() or stripped.decode().isalnum()
        else _NON_ALNUM.sub("", stripped.decode()).encode()
    )


def _match_quoted_messages(parsed: DataFrame, stage: Stage) -> DataFrame:
    """Find the earlier message that each message quotes, as column `quoted`.

    Each passage is attributed to its first occurrence only, so common phrases don't cause join fan-out. Duplicate
    rows scale all of a message's overlap sizes equally, so the input needn't be deduplicated first.
    """
    unquoted_hashes = parsed.select(*_MESSAGE_NO_KEY, explode("said").alias("digest"))
    originals = stage(
        unquoted_hashes.groupBy("conversation", "digest").agg(
            F.min("message_no").alias("quoted")
        )
    )
    matches = parsed.select(*_MESSAGE_NO_KEY, inline("quotes")).join(
        originals, ["conversation", "digest"]
    )
    overlaps = (
        matches.filter("quoted < message_no")
        .groupBy(*_MESSAGE_NO_KEY, "level", "quoted")
        .agg(F.sum("size").alias("size"))
    )
    return overlaps.groupBy(_MESSAGE_NO_KEY).agg(
        max_by("quoted", struct(-col("level"), "size", "quoted")).alias("quoted")
    )


def _assign_dialogue_positions(
    replies: DataFrame, messages_per_chunk: int, stage: Stage
) -> DataFrame:
    """Compute `dialogue` and `position` for every message that continues a dialogue.

    Tasks traverse chains of first replies within chunks of a conversation. A chain that starts before its chunk is
    traced back to its anchor, the last message outside the chunk, and only the anchors are resolved further.
    """

    def traverse_chains(edges: Iterator[tuple]) -> Iterator[tuple]:
        for (conversation, chunk), chunk_edges in groupby(edges, lambda edge: edge[:2]):
            chain_tails = {}
            for *_, message_no, reply_to in chunk_edges:
                start, position = chain_tails.pop(reply_to, (reply_to, 0))
                chain_tails[message_no] = start, position + 1
                yield conversation, message_no, start, position + 1, start // messages_per_chunk == chunk

    by_parent = replies.dropna(subset="reply_to").groupBy("conversation", "reply_to")
    first_replies = by_parent.agg(F.min("message_no").alias("message_no"))
    chunk_no = floor(col("message_no") / messages_per_chunk).alias("stretch")
    edges = first_replies.select("conversation", chunk_no, "message_no", "reply_to")
    sorted_edges = edges.repartition("conversation", "stretch").sortWithinPartitions(
        _MESSAGE_NO_KEY
    )
    local_positions = stage(
        map_records(sorted_edges, traverse_chains, _POSITIONS_SCHEMA)
    )
    if (unresolved := local_positions.filter("NOT settled")).isEmpty():
        return local_positions.drop("settled")

    anchors = unresolved.select(
        "conversation", col("dialogue").alias("message_no")
    ).distinct()
    anchors = stage(
        anchors.join(local_positions, _MESSAGE_NO_KEY, "left")
        .withColumn("dialogue", coalesce("dialogue", "message_no"))
        .fillna({"position": 0, "settled": True})
    )
    # Pointer jumping: each iteration doubles the number of chunks that the anchors have been traced back through.
    while not anchors.filter("NOT settled").isEmpty():
        anchors = stage(_resolve_anchors(anchors, anchors))
    return _resolve_anchors(local_positions, anchors).drop("settled")


def _resolve_anchors(positions: DataFrame, anchors: DataFrame) -> DataFrame:
    """Move each unresolved row to its anchor's dialogue and add the anchor's position to its own."""
    anchor_lookup = anchors.toDF(
        "conversation", "dialogue", "further", "distance", "found"
    )
    joined = positions.filter("NOT settled").join(
        anchor_lookup, ["conversation", "dialogue"]
    )
    updated = joined.select(
        *_MESSAGE_NO_KEY, "further", col("position") + col("distance"), "found"
    )
    return positions.filter("settled").union(updated)

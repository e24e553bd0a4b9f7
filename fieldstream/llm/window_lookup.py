"""Distributed lookup of whether the windows in each block of text also occur in another block.

A block packs its lookups into one request row per hash range and receives one bit per lookup. The numbers of blocks
and ranges both grow with the corpus, so at a few terabytes each row would hold a single window. To avoid this, a block
sends to a bounded number of coarser ranges, and relays merge the rows of many blocks and repartition them into the
finer ranges.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, pmod, shiftleft

from fieldstream.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Relays shuffle every window a second time, which only pays off when rows would hold few windows. With 4 MB blocks,
# relays are used from 512 GB of text (about 20 windows per row), and one relay layer is enough for petabytes.
MAX_ROWS_PER_SENDER = 32_768

# `block` identifies the sender. A negative bucket marks a passthrough row, which is returned to the sender unchanged.
REQUEST_SCHEMA = (
    "block bigint, bucket bigint, payload binary, first_docs binary, targets binary"
)
_RESPONSE_SCHEMA = "block bigint, bucket bigint, payload binary, size bigint"


@dataclass(frozen=True)
class Route:
    """A plan for reaching `buckets` hash ranges in `hops` shuffles, with at most `fan_out` rows per sender per hop."""

    buckets: int
    fan_out: int
    hops: int

    @classmethod
    def to(cls, buckets: int, max_rows: int = MAX_ROWS_PER_SENDER) -> "Route":
        """Return the route with the fewest hops, using the smallest fan-out to maximise windows per row."""
        if max_rows < 2:
            raise ValueError("a sender must be allowed at least two rows")
        hops = next(hops for hops in count(1) if max_rows**hops >= buckets)
        return cls(
            buckets,
            next(fan_out for fan_out in count(1) if fan_out**hops >= buckets),
            hops,
        )

    @property
    def onwards(self) -> "Route":
        return Route(self.buckets, self.fan_out, self.hops - 1)

    def targets(self, hashes: np.ndarray) -> np.ndarray:
        """Map each window hash to its hash range, preserving sort order."""
        return ((hashes >> 32) * np.uint64(self.buckets) >> 32).astype(np.uint32)

    def questions(
        self,
        sender: int,
        targets: np.ndarray,
        tags: np.ndarray,
        first_docs: np.ndarray | None,
    ) -> pa.Table:
        """Build the request rows for the next hop. `targets` must be ascending; `tags` identify windows within a range.

        With `first_docs`, each lookup checks whether the window occurs in a document with a smaller id. Otherwise it
        checks whether the window occurs in any other block.
        """
        bucket = targets.astype(np.int64) // self.fan_out ** (self.hops - 1)
        offsets = run_offsets(bucket)
        nulls = pa.nulls(len(offsets) - 1, pa.binary())
        return pa.table(
            {
                "block": np.full(len(nulls), sender),
                "bucket": bucket[offsets[:-1]],
                "payload": to_binary_array(tags, offsets),
                "first_docs": (
                    nulls
                    if first_docs is None
                    else to_binary_array(first_docs, offsets)
                ),
                "targets": (
                    nulls if self.hops == 1 else to_binary_array(targets, offsets)
                ),
            }
        )


def attach_passthrough_bits(
    requests: pa.Table, block: int, bits: np.ndarray
) -> pa.Table:
    """Append a passthrough row to a block's requests, so that `bits` is returned with the responses."""
    passthrough_row = {
        "block": block,
        "bucket": -1 - block,
        "payload": np.packbits(bits).tobytes(),
    }
    return pa.concat_tables(
        [requests, pa.Table.from_pylist([passthrough_row], requests.schema)]
    )


def decode_responses(
    responses: pa.Table, num_passthrough_bits: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sender's passthrough bits and one result bit per lookup, in request order."""
    responses = responses.sort_by("bucket")
    data, offsets = flatten_bytes(responses["payload"])
    bits = np.unpackbits(data).view(bool)
    return (
        bits[:num_passthrough_bits],
        bits[concat_ranges(8 * offsets[:-1], responses["size"].to_numpy())],
    )


def process_requests(requests_df: DataFrame, route: Route, tag_type: type) -> DataFrame:
    """Return one response row for each request row, keyed by the sender's `block`."""

    def resolve_requests(requests: pa.Table) -> pa.Table:
        received = _ReceivedRequests(requests, tag_type)
        return received.replies(received.repeated())

    def forward_requests(requests: pa.Table) -> pa.Table:
        received = _ReceivedRequests(requests, tag_type)
        order = received.by_target()
        first_docs = None if received.first_docs is None else received.first_docs[order]
        relay_id = requests["relay"][0].as_py()
        return route.onwards.questions(
            relay_id, received.targets[order], received.tags[order], first_docs
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        received = _ReceivedRequests(requests, tag_type)
        is_duplicate = np.empty(len(received.tags), bool)
        _, is_duplicate[received.by_target()] = decode_responses(responses)
        return received.replies(is_duplicate)

    if route.hops == 1:
        return requests_df.groupBy("bucket").applyInArrow(
            resolve_requests, _RESPONSE_SCHEMA
        )
    # Each relay handles one bucket for `fan_out` senders, which is roughly one sender's volume of data.
    sender_group = floor(pmod("block", lit(1 << 32)) / route.fan_out)
    relay_groups = requests_df.withColumn(
        "relay", shiftleft("bucket", 32) + sender_group
    ).groupBy("relay")
    responses_df = process_requests(
        relay_groups.applyInArrow(forward_requests, REQUEST_SCHEMA),
        route.onwards,
        tag_type,
    )
    return relay_groups.cogroup(responses_df.groupBy("block")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


class _ReceivedRequests:
    """The requests for one hash range or relay, sorted so that forward passes, return passes and retries agree."""

    def __init__(self, requests: pa.Table, tag_type: type):
        requests = requests.sort_by("block")
        self.addresses = requests.select(["block", "bucket"])
        self.note = requests["payload"] if requests["bucket"][0].as_py() < 0 else None
        data, offsets = flatten_bytes(
            requests["payload"] if self.note is None else pa.array([b""])
        )
        self.tags = data.view(tag_type)
        self.sizes = np.diff(offsets) // self.tags.itemsize
        self.targets = flatten_bytes(requests["targets"])[0].view(np.uint32)
        self.first_docs = (
            None
            if requests["first_docs"].null_count
            else flatten_bytes(requests["first_docs"])[0].view(np.int64)
        )

    def by_target(self) -> np.ndarray:
        return np.argsort(self.targets, kind="stable")

    def repeated(self) -> np.ndarray:
        order = np.argsort(self.tags)
        tag_offsets = run_offsets(self.tags[order])
        is_duplicate = np.empty(len(order), bool)
        if self.first_docs is None:
            is_duplicate[order] = np.repeat(
                np.diff(tag_offsets) > 1, np.diff(tag_offsets)
            )
        else:
            doc_ids = self.first_docs[order]
            is_duplicate[order] = doc_ids > np.repeat(
                np.minimum.reduceat(doc_ids, tag_offsets[:-1]), np.diff(tag_offsets)
            )
        return is_duplicate

    def replies(self, is_duplicate: np.ndarray) -> pa.Table:
        """Build one response row per sender, with its result bits padded to whole bytes."""
        byte_offsets = lengths_to_offsets((self.sizes + 7) // 8)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[concat_ranges(8 * byte_offsets[:-1], self.sizes)] = is_duplicate
        payload = (
            to_binary_array(np.packbits(bits), byte_offsets)
            if self.note is None
            else self.note.cast(pa.binary())
        )
        return self.addresses.append_column("payload", payload).append_column(
            "size", pa.array(self.sizes)
        )

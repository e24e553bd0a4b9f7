"""Helpers for passing text to NumPy in size-bounded slices and for working with ragged arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from fieldstream.functions.columns import ColumnOrName

SLICE_BYTES = 2 << 20
ARROW_BATCH_BYTES = 5 << 20

Kernel = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size, unless the user has already configured one.

    At Spark's default of 64 MB, the JVM and Python copies of a batch use more memory than processing it does. The
    setting must stay in effect after this call because DataFrames are evaluated lazily.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last one."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def balanced_slices(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Return consecutive slices of roughly equal total size, each within `max_size` excluding its last item."""
    offsets = lengths_to_offsets(sizes)
    target_size = offsets[-1] // (offsets[-1] // max_size + 1) + 1
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(offsets[:-1] // target_size).tolist())
    ]


def byte_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of roughly equal byte size over an array of strings or of lists of 32-bit numbers."""
    if pa.types.is_list(values.type):
        return balanced_slices(
            4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64),
            max_bytes,
        )
    return balanced_slices(pc.binary_length(values).fill_null(0).to_numpy(), max_bytes)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a NumPy array at the given offsets into an Arrow binary array with one value per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * elements.itemsize),
        pa.py_buffer(elements.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like `to_binary_array`, but return strings. The bytes must be valid UTF-8."""
    return to_binary_array(data, offsets).view(pa.string())


def make_sliced_udf(
    make_kernel: Callable[[], Kernel], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[[ColumnOrName], Column]:
    """Create an Arrow UDF that initialises its kernel once per task and applies it to slices of similar byte size."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            for row_slice in byte_slices(batch, slice_bytes):
                yield kernel(batch[row_slice])

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_kernel, return_type)

"""Count tokens without materialising the token ids of a whole text."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from fieldstream.llm.batches import Kernel, make_sliced_udf, sanitize_text
from fieldstream.llm.vocabulary import FRAGMENT_SLICE_BYTES, Vocabulary


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, which matches the tokenizer library's count for the whole `text`.

    An Arrow UDF splits the texts at safe boundaries, encodes the distinct fragments in batches balanced by byte
    size, and returns only the counts. A very long text therefore needs no more tokenizer memory than many short
    ones. No shuffle is required.

    Null and empty texts count as 0. Rows are counted independently, so duplicates are preserved and empty input
    returns no rows. Existing `n_bytes` and `n_tokens` columns are replaced; others pass through, including nulls.
    """

    def make_counter() -> Kernel:
        encoder = vocabulary.encoder()
        return lambda texts: pa.array(encoder.counts(texts))

    token_count_udf = make_sliced_udf(make_counter, "bigint", FRAGMENT_SLICE_BYTES)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count_udf(sanitize_text())}
    )

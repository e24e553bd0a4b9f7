"""Strict parsing of JSON text against a declared schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    transform,
    when,
    xxhash64,
)

from fieldstream.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse `text` as `schema`, returning null unless it is exactly one JSON value with the expected structure.

    Plain `from_json` ignores trailing text, accepts an object as a single-element array, and returns partial
    results for truncated input. Wrapping the text in an envelope object detects all three cases. The sentinel keys
    before and after the text contain its hash, so the input can't inject JSON that closes the envelope.
    """
    text_hash = xxhash64(text).cast("string")
    start_key = concat(lit("<"), text_hash)
    end_key = concat(lit(">"), text_hash)

    def unwrap(envelope: Column) -> Column:
        is_valid = envelope["corrupt"].isNull() & (
            map_keys(envelope["sealed"]) == array(start_key, end_key)
        )
        return when(is_valid, get(map_values(envelope["sealed"]), 0))

    parsed = from_json(
        concat(
            lit('{"sealed":{"'),
            start_key,
            lit('":'),
            text,
            lit(',"'),
            end_key,
            lit('":null}}'),
        ),
        f"sealed map<string, {schema}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    # Use a single-element array so the envelope is parsed once, no matter how often `unwrap` references it.
    return get(transform(array(parsed), unwrap), 0)

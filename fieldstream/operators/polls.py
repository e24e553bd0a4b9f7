"""Parsing of station website responses, and filtering of polls down to new readings.

A response looks like `{"fecha": "31-12 23:45", "lecturas": {"temperatura": "21.4", ...}}`. Stations are polled more
often than they measure, so most responses duplicate the previous one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    format_string,
    greatest,
    isnull,
    lit,
    regexp_replace,
    size,
    transform,
    unix_seconds,
    when,
)

from fieldstream.functions.documents import parse_json_strict
from fieldstream.functions.numbers import parse_decimal
from fieldstream.functions.times import HOUR, bucket_number, parse_yearless_time
from fieldstream.operators.keys import first_per_key, flag_matches
from fieldstream.parsing import with_columns_evaluated_once
from fieldstream.scratch import checkpoint_eagerly
from fieldstream.sources.payloads import HTTP_OK
from fieldstream.tables import MEASURES

ARRIVAL_ORDER = ("polled_at", "poll_id")

# `lecturas` is a variant because a struct can't distinguish a missing field from a null one.
RESPONSE_SCHEMA = "struct<fecha:string, lecturas:variant>"


def polls_to_messages(polls: DataFrame) -> DataFrame:
    """Return the successful polls in the queue message schema."""
    return polls.filter(col("status") == HTTP_OK).select(
        "poll_id", "station_id", "polled_at", "body"
    )


def _with_parsed_response(df: DataFrame) -> DataFrame:
    """Add the parsed `document`, its `reading_time`, and its measures as the map `cells` if they are an object."""
    # JSON allows duplicate keys, and the last value wins. Spark only supports this via a session config, not an option.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = {
        "reading_time": parse_yearless_time("document.fecha", "polled_at"),
        "cells": col("document.lecturas").try_cast("map<string, variant>"),
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            df, {"document": parse_json_strict("body", RESPONSE_SCHEMA)}
        ),
        fields,
    )


def _is_valid_poll() -> Column:
    return col("reading_time").isNotNull() & (size("cells") > 0)


def filter_valid_polls(polls: DataFrame) -> DataFrame:
    """Return successful polls with a valid `reading_time` and at least one measure. Supports streaming input."""
    return (
        _with_parsed_response(polls_to_messages(polls))
        .filter(_is_valid_poll())
        .drop("document", "cells")
    )


def filter_new_readings(polls: DataFrame, published: DataFrame) -> DataFrame:
    """Return valid polls whose reading is newer than those of all earlier polls and the station's `last_updated`.

    Only the first poll of each reading time can be new, so polls are deduplicated before the window. Reading times
    are whole minutes, which bounds the size of a station's window partition regardless of polling frequency.
    """
    first_polls = first_per_key(
        filter_valid_polls(polls), ["station_id", "reading_time"], ARRIVAL_ORDER
    )
    running_window = (
        Window.partitionBy("station_id")
        .orderBy(*ARRIVAL_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        first_polls.withColumn("newest", F.max("reading_time").over(running_window))
        .join(published.select("station_id", "last_updated"), "station_id", "left")
        .filter(
            "reading_time = newest AND (last_updated IS NULL OR reading_time > last_updated)"
        )
        .select("poll_id", "station_id", "polled_at", "reading_time", "body")
    )


def build_message_body() -> Column:
    """Append `station_id` to a valid poll's JSON body, preserving the rest of the raw text."""
    return concat(
        regexp_replace("body", r"\}\s*\z", ""),
        format_string(',"station_id":%d}', "station_id"),
    )


def validate_messages(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each message's `date_time`, measures and rejection `reason`, if any.

    A missing measure defaults to 0.0, because stations omit sensors they don't have. A measure that is present but
    not numeric rejects the whole message.
    """
    cells = col("cells")
    raw_values = transform(
        lit(list(MEASURES.values())),
        lambda name: when(cells[name].isNull(), "0").otherwise(
            cells[name].try_cast("string")
        ),
    )
    measures = [
        col("numbers")[index].alias(measure) for index, measure in enumerate(MEASURES)
    ]
    reason = (
        when(col("document").isNull(), "bad_json")
        .when(col("reading_time").isNull(), "bad_time")
        .when(
            col("document.lecturas").isNotNull() & col("cells").isNull(), "bad_readings"
        )
        .when(exists("numbers", isnull), "bad_measure")
        .when(~col("known_station"), "unknown_station")
    )
    parsed = with_columns_evaluated_once(
        _with_parsed_response(messages),
        {"numbers": transform(raw_values, parse_decimal)},
    )
    return flag_matches(parsed, stations, ["station_id"], "known_station").select(
        *messages.columns,
        col("reading_time").alias("date_time"),
        *measures,
        reason.alias("reason")
    )


def classify_polls(polls: DataFrame, slice_seconds: int = HOUR) -> DataFrame:
    """Assign each poll a `verdict`: `new`, `repeat`, `late` (with `seconds_behind`) or `unusable`.

    The latest prior reading time is computed within each time slice and combined with the maximum of all earlier
    slices. This avoids skew by spreading a high-volume station's history over many tasks.
    """
    valid_reading_time = when(
        (col("status") == HTTP_OK) & _is_valid_poll(), col("reading_time")
    )
    sliced_polls = checkpoint_eagerly(
        _with_parsed_response(polls)
        .select(
            "poll_id",
            "station_id",
            "polled_at",
            valid_reading_time.alias("reading_time"),
        )
        .distinct()
        .withColumn("slice", bucket_number("polled_at", slice_seconds))
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_slice_maxima = sliced_polls.groupBy("station_id", "slice").agg(
        F.max(F.max("reading_time"))
        .over(preceding_rows.partitionBy("station_id").orderBy("slice"))
        .alias("carried")
    )
    prior_max_in_slice = F.max("reading_time").over(
        preceding_rows.partitionBy("station_id", "slice").orderBy(*ARRIVAL_ORDER)
    )
    seconds_behind = col("behind")
    verdict = (
        when(col("reading_time").isNull(), "unusable")
        .when(seconds_behind > 0, "late")
        .when(seconds_behind == 0, "repeat")
        .otherwise("new")
    )
    return (
        sliced_polls.join(prior_slice_maxima, ["station_id", "slice"])
        .withColumn(
            "behind",
            unix_seconds(greatest("carried", prior_max_in_slice))
            - unix_seconds("reading_time"),
        )
        .select(
            "poll_id",
            "station_id",
            "reading_time",
            verdict.alias("verdict"),
            when(seconds_behind > 0, seconds_behind).alias("seconds_behind"),
        )
    )

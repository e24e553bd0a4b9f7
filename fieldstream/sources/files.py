"""Whole-file I/O for uploads and for images in an object store.

Spark's built-in readers skip empty files and names that start with a dot or an underscore, which is how some cameras
name every photo. Tasks therefore list and read these folders directly, and each file is identified by its whole path.
"""

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fieldstream.functions.columns import ColumnOrName
from fieldstream.functions.numbers import parse_integer
from fieldstream.session import get_shuffle_partition_count
from fieldstream.sources.shared_folder import SharedFolder, create_export_folder
from fieldstream.sources.tasks import (
    TaskFolder,
    to_record_batches,
    map_records,
    unescape_path,
)

_LISTING_SCHEMA = (
    "file_name string, is_folder boolean, size_bytes bigint, modified_at timestamp"
)


def resolve_existing_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an input folder, or raise `FileNotFoundError` if it doesn't exist."""
    folder = SharedFolder(spark, path)
    if not folder.exists("."):
        raise FileNotFoundError(f"{folder.uri} doesn't exist")
    return folder.uri


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's files as `file_name` (the relative path), `size_bytes` and `modified_at`.

    Subfolders are listed in parallel, and the result is repartitioned by `file_name` to distribute files across tasks.
    """
    uri = resolve_existing_folder(spark, folder)
    num_partitions = get_shuffle_partition_count(spark)

    def expand_subfolders(entries: Iterator[tuple]) -> Iterator[tuple]:
        source_folder = TaskFolder(uri)
        for entry in entries:
            yield from (
                source_folder.entries(entry[0], recursive=True) if entry[1] else [entry]
            )

    top_level_df = map_records(
        spark.range(1, numPartitions=1),
        lambda _: TaskFolder(uri).entries(),
        _LISTING_SCHEMA,
    )
    listing_df = map_records(
        top_level_df.repartition("file_name"), expand_subfolders, _LISTING_SCHEMA
    )
    return (
        listing_df.filter("NOT is_folder")
        .drop("is_folder")
        .repartition(num_partitions, "file_name")
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `list_files` rows with a `file_bytes` column. A file is opened only if its bytes are used."""
    uri = resolve_existing_folder(spark, folder)
    schema = pa.schema({"file_bytes": pa.binary()})

    def read_contents(name_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        source_folder = TaskFolder(uri)
        rows = (
            (source_folder.read(name),)
            for batch in name_batches
            for name in batch.to_pylist()
        )
        return (batch[0] for batch in to_record_batches(rows, schema))

    return list_files(spark, folder).withColumn(
        "file_bytes", arrow_udf(read_contents, "binary")("file_name")
    )


def _parse_file_name_id(extension: str) -> Column:
    return parse_integer(
        regexp_extract("file_name", rf"^(0|-?[1-9]\d*)\.{extension}\z", 1)
    )


def _upload_id(extension: str) -> Column:
    """Return the numeric ID in the file name, falling back to a deterministic non-negative hash of the path."""
    return coalesce(
        _parse_file_name_id(extension), shiftrightunsigned(xxhash64("file_name"), 1)
    )


def read_uploaded_documents(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read each file in a folder as one payload of the given kind. Multiline documents are supported.

    `file_order` sorts files named `<payload_id>.json` first, by ID, followed by the remaining files by path.
    """
    file_id = _parse_file_name_id("json")
    return read_files(spark, folder).select(
        _upload_id("json").alias("payload_id"),
        struct(
            file_id.isNull().alias("unnumbered"), file_id.alias("number"), "file_name"
        ).alias("file_order"),
        lit(kind).alias("kind"),
        lit(None).cast("int").alias("status"),
        col("file_bytes").cast("string").alias("body"),
    )


def read_photo_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder of `<photo_id>.<extension>` photos as `photo_id`, `file_name` and `file_bytes`."""
    return read_files(spark, folder).select(
        _upload_id(r"\w+").alias("photo_id"), "file_name", "file_bytes"
    )


def read_object_buckets(spark: SparkSession, buckets: Mapping[str, str]) -> DataFrame:
    """Read the files in each storage tier's bucket or folder, using the schema of the image objects table.

    The object key is the path within the bucket, with any escaping applied on export reversed.
    """

    def read_bucket(tier: str, bucket: str) -> DataFrame:
        object_key = unescape_path("file_name").alias("object_key")
        return read_files(spark, bucket).select(
            object_key, lit(tier).alias("tier"), "modified_at", "file_bytes"
        )

    return reduce(
        DataFrame.union, (read_bucket(tier, bucket) for tier, bucket in buckets.items())
    )


def write_files(df: DataFrame, folder: str, path: Column, content: ColumnOrName) -> int:
    """Write each row's bytes to a file in a new folder and return the file count. `path` is an array of segments."""
    uri = create_export_folder(df.sparkSession, folder)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        output_folder = TaskFolder(uri)
        for path_segments, data in rows:
            with output_folder.create(*path_segments) as stream:
                stream.write(data)
            yield (len(data),)

    return map_records(
        df.select(path, content).toDF("path", "content"),
        write_partition,
        "size_bytes bigint",
    ).count()

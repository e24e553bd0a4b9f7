"""CSV and GeoJSON exports. The output folder must not already exist."""

import shutil
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, concat, floor, format_string, when
from pyspark.sql.types import StructType

from fieldstream.scratch import checkpoint_eagerly, new_scratch_path
from fieldstream.session import get_shuffle_partition_count
from fieldstream.sources.shared_folder import SharedFolder, create_export_folder
from fieldstream.sources.tasks import TaskFolder, map_records

# Use RFC 4180 quoting and preserve surrounding whitespace; by default Spark escapes with a backslash and trims.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On local or mounted file systems, Hadoop writes a hidden checksum file for every output file, doubling an export's
# file count. Disable the FileSystem cache so that the override applies only to this write.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_csv(
    df: DataFrame, folder: str, split_by: Sequence[str], order: Sequence[str]
) -> None:
    """Write CSV files with a header, partitioned by `split_by`. Large partitions span multiple files."""
    partitioned_df = df.repartitionByRange(
        get_shuffle_partition_count(df.sparkSession), *split_by, *order
    )
    writer = partitioned_df.sortWithinPartitions(*split_by, *order).write
    writer.options(**CSV_OPTIONS, **_NO_CHECKSUM_OPTIONS).partitionBy(*split_by).csv(
        str(folder)
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export. Filters on its partition columns benefit from partition pruning."""
    return spark.read.options(**CSV_OPTIONS).csv(
        str(folder), schema=schema, multiLine=True
    )


def write_feature_collections(
    features_df: DataFrame, folder: str, features_per_part: int = 100_000
) -> None:
    """Write each area's numbered GeoJSON features as one FeatureCollection, `<area_id>.geojson`.

    Large areas are sorted and written as part files in parallel, so a single task only has to concatenate
    the parts.
    """
    spark = features_df.sparkSession
    uri = create_export_folder(spark, folder)
    parts_uri = SharedFolder(spark, new_scratch_path(spark, "geojson-parts")).uri

    def write_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        output_folder = TaskFolder(uri)
        parts_folder = TaskFolder(parts_uri)
        for (name, num_parts, part_index), part_rows in groupby(
            rows, key=lambda row: row[:3]
        ):
            with (
                output_folder.create(name)
                if num_parts == 1
                else parts_folder.create(name, str(part_index))
            ) as stream:
                for *_, line in part_rows:
                    stream.write(line)
            if part_index == 1:
                yield name, num_parts

    def concat_parts(multipart_files: Iterator[tuple]) -> Iterator[tuple]:
        output_folder = TaskFolder(uri)
        parts_folder = TaskFolder(parts_uri)
        for name, num_parts in multipart_files:
            with output_folder.create(name) as stream:
                for part_index in range(num_parts):
                    with parts_folder.open(name, str(part_index)) as source:
                        shutil.copyfileobj(source, stream)
            yield (name,)

    feature_pos = col("feature_pos")
    feature_count = col("feature_count")
    line_text = concat(
        when(feature_pos == 1, '{"type":"FeatureCollection","features":[\n').otherwise(
            ""
        ),
        "feature",
        when(feature_pos == feature_count, "\n]}\n").otherwise(",\n"),
    )
    lines_df = (
        features_df.select(
            format_string("%d.geojson", "area_id").alias("name"),
            ceil(feature_count / features_per_part).alias("parts"),
            floor((feature_pos - 1) / features_per_part).alias("part"),
            feature_pos,
            line_text.cast("binary").alias("text"),
        )
        .repartition("name", "part")
        .sortWithinPartitions("name", feature_pos)
        .drop("feature_pos")
    )
    multipart_files_df = checkpoint_eagerly(
        map_records(lines_df, write_parts, "name string, parts bigint")
    )
    map_records(multipart_files_df, concat_parts, "name string").count()

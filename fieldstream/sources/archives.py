"""Validation, extraction and writing of zip archives."""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from fieldstream.scratch import checkpoint_eagerly
from fieldstream.sources.shared_folder import create_export_folder
from fieldstream.sources.tasks import TaskFolder, decode_files, map_records

# Exceptions that `zipfile` raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def validate_archives(archives_df: DataFrame) -> DataFrame:
    """Validate each archive in `zip_bytes` and return one row per member, keeping the other input columns.

    Adds `member_pos` (1-based), `member_name`, `size_bytes` and `content_md5`. An archive that can't be fully
    extracted yields a single row with position 0 instead. Members are read in chunks to limit memory use.
    """

    def get_member_metadata(
        archive: zipfile.ZipFile, member: zipfile.ZipInfo
    ) -> tuple[str, int, str]:
        digest, size_bytes = hashlib.md5(), 0
        with archive.open(member) as stream:
            while chunk := stream.read(1 << 20):
                digest.update(chunk)
                size_bytes += len(chunk)
        return member.filename, size_bytes, digest.hexdigest()

    def validate_archive(zip_bytes: bytes) -> list[tuple]:
        try:
            archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
            return [
                (position, *get_member_metadata(archive, member))
                for position, member in enumerate(archive.infolist(), 1)
            ]
        except _CORRUPT_ARCHIVE_ERRORS:
            return [(0, None, None, None)]

    schema = "member_pos int, member_name string, size_bytes bigint, content_md5 string"
    return decode_files(archives_df, "zip_bytes", validate_archive, schema)


def extract_members(archives_df: DataFrame) -> DataFrame:
    """Extract the members listed in `wanted`, an array of structs, from the valid archives in `zip_bytes`.

    Returns each struct's fields plus `file_bytes`. The structs must include `member_pos` from `validate_archives`.
    """

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for zip_bytes, requested_members in rows:
            archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
            for member in requested_members:
                yield *member.values(), archive.read(
                    archive.infolist()[member["member_pos"] - 1]
                )

    member_ddl = archives_df.schema["wanted"].dataType.elementType.toNullable().toDDL()
    return map_records(
        archives_df.select("zip_bytes", "wanted"),
        extract_partition,
        f"{member_ddl}, file_bytes binary",
    )


def write_archives(
    members_df: DataFrame, folder: str, path_cols: Sequence[str]
) -> DataFrame:
    """Write `member_name` and `file_bytes` to compressed zip archives in a new folder, sorted by member name.

    `path_cols` supply each archive's subfolders and file name. Members are streamed one at a time, so an archive
    can be larger than memory. Returns one row per archive: its path columns, `members`, uncompressed `total_bytes`,
    `first_member`, `last_member`, and the `content_md5` of the concatenated member contents.
    """
    uri = create_export_folder(members_df.sparkSession, folder)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        output_folder = TaskFolder(uri)
        for path_segments, member_rows in groupby(rows, key=lambda row: row[:-2]):
            digest = hashlib.md5()
            with output_folder.create(*path_segments) as stream, zipfile.ZipFile(
                stream, "w"
            ) as archive:
                for *_, name, data in member_rows:
                    # ZipInfo defaults to a fixed timestamp, so task retries produce byte-identical output.
                    archive.writestr(zipfile.ZipInfo(name), data, zipfile.ZIP_DEFLATED)
                    digest.update(data)
            members = archive.infolist()
            total_bytes = sum(member.file_size for member in members)
            yield (
                *path_segments,
                len(members),
                total_bytes,
                members[0].filename,
                members[-1].filename,
                digest.hexdigest(),
            )

    partitioned_df = members_df.select(
        *path_cols, "member_name", "file_bytes"
    ).repartition(*path_cols)
    schema = "".join(f"{name} string, " for name in path_cols)
    schema += "members bigint, total_bytes bigint, first_member string, last_member string, content_md5 string"
    return checkpoint_eagerly(
        map_records(
            partitioned_df.sortWithinPartitions(*path_cols, "member_name"),
            write_partition,
            schema,
        )
    )

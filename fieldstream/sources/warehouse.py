"""A folder of Parquet tables with atomic multi-table transactions.

A job writes its rows to new `<table>/write=<id>` folders, then commits by publishing a small versioned manifest that
lists the folders of every table. Readers use the latest manifest, so a failed job's partial writes are never visible
and the job can safely be rerun. Files are never overwritten or deleted.
"""

import copy
import json
import threading
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from fieldstream.functions.times import utc_day
from fieldstream.operators.periods import filter_to_days
from fieldstream.scratch import new_scratch_path
from fieldstream.session import PARQUET_TIMESTAMP_TYPE, default_setting
from fieldstream.sources.data_folder import table_path
from fieldstream.sources.shared_folder import SharedFolder
from fieldstream.tables import INPUT_TABLES, Table

# Streams write one small folder per micro-batch. Once this many accumulate, the next write compacts them into one.
FOLDERS_BEFORE_FOLDING = 32
# Broadcast the keys of upserted rows up to this row count, so that reading the table shuffles no non-key columns.
BROADCAST_REVISIONS = 1_000_000

_publish_lock = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job committed to one of this job's tables first. Nothing was committed; retry the job."""


class Snapshot:
    """A read-only view of the tables at one manifest version.

    A table consists of its `imported` Parquet data, if any, plus its `folded` (compacted or overwritten) and
    `appended` folders. Rows in its `revised` (upserted) folders replace rows with the same key on read. For a
    partitioned table, only the partitions listed under `sections` are read from each folder, and partitions listed
    under `rewritten` are excluded from the imported data.
    """

    def __init__(self, warehouse: "Warehouse"):
        self.spark = warehouse.spark
        self._root = warehouse.root
        self.version, self.manifest = warehouse.newest_manifest()

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been imported or written."""
        return table.name in self.manifest["tables"]

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of the stream's last micro-batch in this snapshot, or -1 if there is none."""
        return self.manifest["batches"].get(stream_name, -1)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, which is empty if never written. If `partitions` is given, others are pruned before listing."""
        df = self._read_folders(
            table, self._listed(table, "folded", "appended"), partitions
        ).drop("write")
        if paths := self._listed(table, "imported"):
            imported_df = self.spark.read.schema(table.schema).parquet(*paths)
            imported_df = _with_day(
                table, _filter_to_partitions(table, imported_df, partitions)
            )
            if rewritten_partitions := self._listed(table, "rewritten"):
                imported_df = imported_df.filter(
                    ~col(table.section).cast("string").isin(rewritten_partitions)
                )
            df = imported_df.select(df.columns).unionByName(df)
        if self._listed(table, "revised"):
            upserts_df = self._revised(table, partitions)
            df = self._without(
                table, df, upserts_df.select(_row_key(table))
            ).unionByName(upserts_df)
        return df

    def appended(self, table: Table, lineage: str = "") -> DataFrame:
        """Read only the rows appended by jobs. `lineage` is the DDL schema of extra columns written with them."""
        return self._read_folders(
            table, self._listed(table, "folded", "appended"), None, lineage
        ).drop("write")

    def _entry(self, table: Table) -> dict:
        return self.manifest["tables"].get(table.name, {})

    def _listed(self, table: Table, *categories: str) -> list[str]:
        return [
            item
            for category in categories
            for item in self._entry(table).get(category, [])
        ]

    def _revised(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        folders = self._listed(table, "revised")
        key_cols = _row_key(table)
        upserts_df = self._read_folders(table, folders, partitions)
        if len(folders) > 1:
            latest_df = upserts_df.groupBy(key_cols).agg(F.max("write").alias("write"))
            upserts_df = self._without(
                table,
                upserts_df,
                upserts_df.select(latest_df.columns).subtract(latest_df),
            )
        return upserts_df.drop("write")

    def _without(
        self, table: Table, df: DataFrame, excluded_keys_df: DataFrame
    ) -> DataFrame:
        should_broadcast = (
            self._entry(table).get("revised_rows", float("inf")) <= BROADCAST_REVISIONS
        )
        keys_df = broadcast(excluded_keys_df) if should_broadcast else excluded_keys_df
        return df.join(keys_df, keys_df.columns, "left_anti").select(df.columns)

    def _read_folders(
        self,
        table: Table,
        folders: list[str],
        partitions: Collection[str] | None,
        lineage: str = "",
    ) -> DataFrame:
        schema = ", ".join(
            filter(
                None,
                [table.schema, lineage, table.day_of and "day date", "write string"],
            )
        )
        empty_df = self.spark.sql(
            f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
        )
        paths = self._paths(table, folders, partitions)
        return (
            self._load(self.spark.read.schema(schema), table, paths).select(
                empty_df.columns
            )
            if paths
            else empty_df
        )

    def _paths(
        self,
        table: Table,
        folders: list[str],
        partitions: Collection[str] | None = None,
    ) -> list[str]:
        if not table.section:
            return [f"write={folder}" for folder in folders]
        partition_dirs = (
            (folder, name)
            for folder in folders
            for name in self._entry(table)["sections"][folder]
        )
        return [
            f"write={folder}/{name}"
            for folder, name in partition_dirs
            if partitions is None or _parse_partition_value(name) in partitions
        ]

    def _load(
        self, reader: DataFrameReader, table: Table, paths: list[str]
    ) -> DataFrame:
        base_path = f"{self._root}/{table.name}"
        df = reader.option("basePath", base_path).parquet(
            *(f"{base_path}/{path}" for path in paths)
        )
        # Partition paths don't distinguish empty strings from nulls, and partition values are never null.
        return (
            df.fillna("", [table.section])
            if (table.section, "string") in df.dtypes
            else df
        )


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which become visible to others on commit.

    Input rows may have columns beyond the table schema, such as the source file. These are stored for lineage and
    omitted by `read`. All writes except `merge` return the written rows, read back from storage. Different
    tables may be written from different threads.
    """

    def append(self, table: Table, df: DataFrame, in_ranges: bool = False) -> DataFrame:
        """Append rows whose keys are known to be new. Here and below, `in_ranges` skips the range repartition."""
        if (
            len(small_folders := self._listed(table, "appended"))
            >= FOLDERS_BEFORE_FOLDING
        ):
            reader = self.spark.read.option("mergeSchema", True)
            with_lineage_df = self._load(
                reader, table, self._paths(table, small_folders)
            )
            self._forget(table, small_folders)
            self._write(table, with_lineage_df.drop("write"), "folded")
        return self._write(table, df, "appended", in_ranges)

    def insert_new(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert rows whose keys are not already in the table. Keys must be unique in `df`.

        Only the partitions present in `df` are scanned, at the cost of an extra pass over `df`.
        """
        if self.has(table):
            existing_df = self.read(table, get_partition_values(table, df))
            df = df.join(existing_df, list(table.key), "left_anti").select(df.columns)
        return self.append(table, df)

    def upsert(self, table: Table, df: DataFrame, in_ranges: bool = False) -> DataFrame:
        """Insert rows, replacing existing rows with the same key (merge-on-read). Keys must be unique in `df`."""
        if len(self._listed(table, "revised")) >= FOLDERS_BEFORE_FOLDING:
            latest_upserts_df = self._revised(table)
            self._forget(table, self._listed(table, "revised"))
            self._entry(table)["revised_rows"] = self._write(
                table, latest_upserts_df, "revised", in_ranges
            ).count()
        written_df = self._write(table, df, "revised", in_ranges)
        self._entry(table)["revised_rows"] = (
            self._entry(table).get("revised_rows", 0) + written_df.count()
        )
        return written_df

    def merge(self, table: Table, df: DataFrame) -> None:
        """Upsert by rewriting the affected partitions (copy-on-write), so no deltas accumulate. Reads `df` three times."""
        if partitions := get_partition_values(table, df):
            unchanged_df = self.read(table, partitions).join(
                df, list(table.key), "left_anti"
            )
            self.replace(
                table,
                unchanged_df.select(table.columns).union(df.select(table.columns)),
                partitions,
            )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        in_ranges: bool = False,
    ) -> DataFrame:
        """Overwrite the whole table with `df`, or only the given `partitions`, leaving the others' files in place."""
        if partitions is None:
            self.manifest["tables"][table.name] = {}
        else:
            entry = self._entry(table)
            for folder, partition_dirs in list(entry.get("sections", {}).items()):
                partition_dirs[:] = [
                    name
                    for name in partition_dirs
                    if _parse_partition_value(name) not in partitions
                ]
                self._forget(table, [] if partition_dirs else [folder])
            if "imported" in entry:
                entry["rewritten"] = sorted({*entry.get("rewritten", []), *partitions})
        return self._write(table, df, "folded", in_ranges)

    def record_batch(self, stream_name: str, batch_id: int) -> None:
        """Record the ID of the stream's micro-batch that this transaction commits."""
        self.manifest["batches"][stream_name] = batch_id

    def _forget(self, table: Table, folders: list[str]) -> None:
        entry = self._entry(table)
        for folder in folders:
            entry.get("sections", {}).pop(folder, None)
            [category] = [
                category
                for category in ("folded", "appended", "revised")
                if folder in entry.get(category, [])
            ]
            entry[category].remove(folder)

    def _write(
        self, table: Table, df: DataFrame, category: str, in_ranges: bool = False
    ) -> DataFrame:
        _check_required_columns(table, df)
        folders = (
            self.manifest["tables"].setdefault(table.name, {}).setdefault(category, [])
        )
        folder = f"{self.version + 1:012d}-{len(folders):06d}-{uuid.uuid4().hex}"
        path = f"{self._root}/{table.name}/write={folder}"
        output_df = _with_day(table, df)
        if table.cluster_by:
            # Range partitioning handles skew by spreading a high-volume day or station across multiple tasks.
            partitioned_df = (
                output_df
                if in_ranges
                else output_df.repartitionByRange(*table.cluster_by)
            )
            output_df = partitioned_df.sortWithinPartitions(*table.cluster_by)
        output_df.write.parquet(path, partitionBy=table.section)
        if written_names := SharedFolder(self.spark, path).data_names():
            folders.append(folder)
            if table.section:
                self._entry(table).setdefault("sections", {})[folder] = written_names
        return self.spark.read.schema(output_df.schema).parquet(path).select(df.columns)


class Warehouse:
    """The tables stored under `root`. A folder that doesn't exist yet is treated as an empty warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._manifests = SharedFolder(spark, f"{root}/_manifests")
        self.root = self._manifests.uri.rsplit("/", 1)[0]

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> "Warehouse":
        """Create a warehouse as a shallow clone of the tables in `data_dir`, by default in the scratch folder.

        No data is copied: the source files are read in place, so they must remain available. They are never modified.
        """
        warehouse = cls(spark, root or new_scratch_path(spark, "warehouse"))
        source = SharedFolder(spark, data_dir)
        existing_tables = [
            table for table in INPUT_TABLES if source.exists(table_path(".", table))
        ]
        table_entries = {
            table.name: {"imported": [table_path(source.uri, table)]}
            for table in existing_tables
        }
        if not table_entries:
            raise FileNotFoundError(f"{data_dir} holds no tables")
        warehouse._manifests.create_text(
            _manifest_name(1), json.dumps({"tables": table_entries, "batches": {}})
        )
        return warehouse

    def newest_manifest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest. Versions are contiguous, so exponential search avoids a listing."""
        version, step = 0, 1
        while step:
            if self._manifests.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == 0:
            return 0, {"tables": {}, "batches": {}}
        return version, json.loads(self._manifests.read_bytes(_manifest_name(version)))

    def snapshot(self) -> Snapshot:
        """Return a point-in-time view for consistent reads across tables."""
        return Snapshot(self)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table from the latest snapshot. Later commits don't affect the result."""
        return self.snapshot().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits, or commits nothing if it raises."""
        transaction = Transaction(self)
        base_manifest = copy.deepcopy(transaction.manifest)
        # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
        with default_setting(self.spark, PARQUET_TIMESTAMP_TYPE, "TIMESTAMP_MICROS"):
            yield transaction
        with _publish_lock:
            while not self._try_publish(base_manifest, transaction.manifest):
                continue

    def _try_publish(self, base_manifest: dict, updated_manifest: dict) -> bool:
        """Try to commit the changed entries onto the latest manifest, so jobs on other tables can run concurrently."""
        version, latest_manifest = self.newest_manifest()
        for section, entries in updated_manifest.items():
            for name, entry in entries.items():
                if entry != base_manifest[section].get(name):
                    if latest_manifest[section].get(name) != base_manifest[section].get(
                        name
                    ):
                        raise ConcurrentWriteError(f"{name} was changed by another job")
                    latest_manifest[section][name] = entry
        try:
            self._manifests.create_text(
                _manifest_name(version + 1), json.dumps(latest_manifest)
            )
        except FileExistsError:
            return False
        return True


def get_partition_values(table: Table, df: DataFrame) -> set[str] | None:
    """Return the distinct partition values in `df`, or None if the table is unpartitioned.

    Partition columns (days and tiers) have low cardinality, so the values are safe to collect.
    """
    if not table.section:
        return None
    values_df = _with_day(table, df).select(table.section).distinct().dropna()
    return {
        value
        for [value] in values_df.select(col(table.section).cast("string")).collect()
    }


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])


def _filter_to_partitions(
    table: Table, df: DataFrame, partitions: Collection[str] | None
) -> DataFrame:
    if partitions is None:
        return df
    if table.day_of:
        # Unlike Python dates, NumPy dates can represent a mistyped year beyond 9999.
        epoch_days = (
            np.array(list(partitions), "datetime64[D]").astype("int64").tolist()
        )
        return filter_to_days(df, sorted(epoch_days), table.day_of)
    data_type = df.schema[table.section].dataType
    return df.filter(
        col(table.section).isin(
            [lit(value).cast(data_type) for value in sorted(partitions)]
        )
    )


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _with_day(table: Table, df: DataFrame) -> DataFrame:
    return (
        df.withColumn("day", utc_day(table.day_of))
        if table.day_of and "day" not in df.columns
        else df
    )


def _row_key(table: Table) -> list[str]:
    """Return the key columns plus the derived `day`, if any, so day filters can also prune `revised` folders."""
    return [*table.key, "day"] if table.day_of else list(table.key)


def _check_required_columns(table: Table, df: DataFrame) -> None:
    actual_fields = {f"{name} {data_type}" for name, data_type in df.dtypes}
    missing_fields = [
        field.strip()
        for field in table.schema.split(",")
        if field.strip() not in actual_fields
    ]
    if missing_fields:
        raise ValueError(f"rows for {table.name} lack {', '.join(missing_fields)}")

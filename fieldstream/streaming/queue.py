"""A durable message queue backed by JSON Lines files in a shared directory.

Files are published to `pending` and archived to `consumed` once the consumer starts its next batch. Each trigger
therefore lists only the backlog, regardless of how long the queue has been running.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from fieldstream.sources.shared_folder import SharedFolder

# `message` is the station's JSON payload; the other fields identify the source poll.
ENVELOPE_SCHEMA = "poll_id bigint, station_id bigint, polled_at timestamp, reading_time timestamp, message string"

# Spark's default format truncates timestamps to milliseconds, which would make the arrival order ambiguous.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class MessageQueue:
    """A single-publisher, single-consumer queue stored in `folder`, which is created if it does not exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = SharedFolder(spark, folder)
        self._pending = SharedFolder(spark, self._folder.path("pending"))
        # Spark preserves a file's full source path under the archive directory.
        self._consumed = SharedFolder(
            spark, self._folder.path("consumed") + urlsplit(self._pending.uri).path
        )
        self._pending.create()
        self._consumed.create()

    def publish(self, envelopes_df: DataFrame, batch_id: int) -> None:
        """Stage a batch, then move its files to `pending`. Idempotent: a retry only moves the remaining files."""
        batch_dir = f"published/{batch_id:012d}"
        if not self._folder.exists(batch_dir):
            staging_dir = f"published/{self._folder.draft_name()}"
            envelopes_df.write.options(**_JSON_OPTIONS).json(
                self._folder.path(staging_dir)
            )
            self._folder.publish(staging_dir, batch_dir)
        for file_name in SharedFolder(
            self._spark, self._folder.path(batch_dir)
        ).data_names():
            self._folder.publish(
                f"{batch_dir}/{file_name}", f"pending/{batch_id:012d}-{file_name}"
            )

    def read(self) -> DataFrame:
        """Read all pending and consumed messages, for inspection while the consumer is idle."""
        reader = self._spark.read.schema(ENVELOPE_SCHEMA).options(**_JSON_OPTIONS)
        return reader.json([self._pending.uri, self._consumed.uri])

    def stream(self, bytes_per_batch: int = 1 << 30) -> DataFrame:
        """Stream messages in size-limited micro-batches, with the station's JSON payload as `body`."""
        archive_options = {
            "cleanSource": "archive",
            "sourceArchiveDir": self._folder.path("consumed"),
        }
        reader = self._spark.readStream.schema(ENVELOPE_SCHEMA).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        envelopes_df = reader.options(**_JSON_OPTIONS, **archive_options).json(
            self._pending.uri
        )
        return envelopes_df.selectExpr(
            "poll_id", "station_id", "polled_at", "message AS body"
        )

"""Table definitions for a text corpus stored in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fieldstream.sources.data_folder import read_table
from fieldstream.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ("doc_id",),
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int", ("doc_id",))
EMBEDDINGS = Table(
    "embeddings", "vec_id bigint, embedding array<float>, label int", ("vec_id",)
)
CONVERSATIONS = Table(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    ("conv_id", "turn"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given fold. Fold assignment depends only on `doc_id`."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold

"""Turn raw documents into packed training sequences: filter, deduplicate, pack.

Each stage consumes the full output of the previous one. Run it on a data folder with `documents` and `labels`:

    spark-submit corpus_pipeline.py /data/corpus /data/packed
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fieldstream.llm.columns import alias_passthrough_columns
from fieldstream.llm.corpus import LABELS, read_documents
from fieldstream.llm.minhash_dedup import drop_near_duplicates
from fieldstream.llm.packing import pack_documents
from fieldstream.llm.quality import fit_quality
from fieldstream.llm.queries import (
    BYTE_PAIR_FILE,
    DECISION_THRESHOLD,
    END_OF_DOCUMENT_ID,
    REPEAT_WINDOW,
)
from fieldstream.llm.substring_dedup import remove_repeated_substrings
from fieldstream.llm.toxicity import fit_toxicity
from fieldstream.llm.vocabulary import Vocabulary
from fieldstream.scratch import staged, temporary_stages
from fieldstream.session import build_session
from fieldstream.sources.data_folder import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no positive labels, all rows are kept.

    Null text is scored as empty text, and duplicate rows get the same score. All columns pass through.
    """
    positive_labels = read_table(spark, sf_dir, LABELS).filter("quality = 1")
    return docs.filter(fit_quality(docs, positive_labels).score() >= DECISION_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing toxic language anywhere. Null and empty texts are kept. All columns pass through."""
    return docs.filter(
        fit_toxicity(docs, read_table(spark, sf_dir, LABELS)).score()
        < DECISION_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles are 80 percent similar, keeping the smallest id per group.

    Exact duplicate rows collapse to one. Rows with no words or no id are kept. All columns pass through.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller id, and update `n_chars` for shortened texts.

    Every row is kept, even if its text becomes empty. Null texts stay null. All columns pass through.
    """
    aliased, restore = alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    df = remove_repeated_substrings(aliased, REPEAT_WINDOW)
    if "n_chars" in aliased.columns:
        df = df.withColumn(
            "n_chars",
            when(col("n_removed") > 0, length("text")).otherwise(col("n_chars")),
        )
    return restore(df.select(aliased.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens. See `pack_documents` for the output format."""
    return pack_documents(docs, Vocabulary.read(BYTE_PAIR_FILE), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each stage's output in the shared folder."""
    *cleaning_stages, (_, final_transform) = STAGES
    docs = read_documents(spark, sf_dir)
    with temporary_stages(spark) as materialize:
        for _, transform in cleaning_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return staged(final_transform(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)

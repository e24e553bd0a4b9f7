"""Queries that run each operator on a full table from a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from fieldstream.llm.corpus import (
    CONVERSATIONS,
    EMBEDDINGS,
    LABELS,
    in_fold,
    read_documents,
)
from fieldstream.llm.embedding_dedup import find_embedding_duplicates
from fieldstream.llm.fingerprints import build_lexicon, fingerprint_texts
from fieldstream.llm.minhash_dedup import MinHashConfig, find_near_duplicates
from fieldstream.llm.packing import pack_documents
from fieldstream.llm.quality import fit_quality
from fieldstream.llm.quotations import build_dialogues, link_replies
from fieldstream.llm.substring_dedup import remove_repeated_substrings
from fieldstream.llm.token_counts import count_tokens
from fieldstream.llm.toxicity import fit_toxicity
from fieldstream.llm.unigram import UnigramModel
from fieldstream.llm.vocabulary import Vocabulary
from fieldstream.sources.data_folder import read_table

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
REPEAT_WINDOW = 13
# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on positive labels from four folds and holding out the fifth for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(0, 5)
    trusted = read_table(spark, data_dir, LABELS).filter(
        ~is_held_out & (col("quality") == 1)
    )
    return _build_predictions(docs, fit_quality(docs, trusted).score(), is_held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, training on labels from three folds and holding out the fourth for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    labels = read_table(spark, data_dir, LABELS).filter(~is_held_out)
    return _build_predictions(docs, fit_toxicity(docs, labels).score(), is_held_out)


def _build_predictions(
    docs: DataFrame, score: Column, is_held_out: Column
) -> DataFrame:
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = SENTENCE_PIECE_FILE
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding round-trips to the original text."""
    pieces = UnigramModel.read(tokenizer).encode_checked()
    encoded = (
        read_documents(spark, data_dir)
        .select("doc_id", pieces.alias("pieces"))
        .select("doc_id", "pieces.*")
    )
    return encoded.select(
        "doc_id", "ids", size("ids").cast("bigint").alias("n_pieces"), "round_trips"
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document using a lexicon built from the full corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return fingerprint_texts(docs, build_lexicon(docs))


def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its duplicate group and whether it is kept."""
    return find_embedding_duplicates(read_table(spark, data_dir, EMBEDDINGS), threshold)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = BYTE_PAIR_FILE,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents with more than `limit` tokens."""
    counts = count_tokens(read_documents(spark, data_dir), Vocabulary.read(tokenizer))
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, window: int = REPEAT_WINDOW
) -> DataFrame:
    """Remove substrings seen in earlier documents and return each document's removed word count and checksum.

    The checksum is the SHA-256 of the remaining words joined by single spaces.
    """
    deduplicated = remove_repeated_substrings(
        read_documents(spark, data_dir).select("doc_id", "text"), window
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def minhash_dedup(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept."""
    return find_near_duplicates(read_documents(spark, data_dir), MinHashConfig(percent))


def packing(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_PAIR_FILE
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and the CRC32 of its token ids."""
    pieces = pack_documents(
        read_documents(spark, data_dir), Vocabulary.read(tokenizer), END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quoted text from messages and group them into dialogues where each message replies to the previous one."""
    return build_dialogues(link_replies(read_table(spark, data_dir, CONVERSATIONS)))

"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  words ",
    "It's 12 o'clock,\r\n\r\n   isn't it?  ",
    "naïve  café　 　日本語。\n😀 ▁marker \x85 \x1c end\x00",
    "before <|endoftext|> after<|endoftext|> <s> </s> <0x41>",
    "x" * 5000,
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zé"]
    word_ids = (str(int(vocab_size ** rng.random())) for _ in range(num_words))
    words = (
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's internal names, and a null column whose name needs quoting."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in names),
        lit(None).cast("int").alias("a.b"),
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_sql_on_documents(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(sql))

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnotnull, length

import corpus_pipeline
from fieldstream.llm.corpus import DOCUMENTS, LABELS, read_documents
from fieldstream.scratch import staged
from fieldstream.sources.data_folder import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns


def test_pipeline_removes_low_quality_toxic_and_duplicate_documents(spark, sample_dir):
    packed = (
        corpus_pipeline.run(spark, sample_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("packed"))
    )
    assert packed.filter("packed != doc_tokens").isEmpty()
    docs = (
        read_documents(spark, sample_dir)
        .join(packed, "doc_id", "left")
        .withColumn("kept", isnotnull("packed"))
    )
    assert docs.filter("kept").groupBy("text").count().filter("count > 1").isEmpty()
    labelled = docs.join(read_table(spark, sample_dir, LABELS), "doc_id")
    retention_rate = dict(
        labelled.groupBy(expr("quality = 1 AND toxic = 0"))
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert retention_rate[True] > 0.8 and retention_rate[False] < 0.05


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, sample_dir):
    sample = read_documents(spark, sample_dir)
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(15), 50_000)]
    rows = [
        (-index or None, text, None, None, None) for index, text in enumerate(texts)
    ]
    edge_case_docs = spark.createDataFrame(rows, DOCUMENTS.schema)
    docs = add_conflicting_columns(
        sample.union(sample.filter("doc_id < 50")).union(edge_case_docs),
        "score",
        "kept",
        "n_removed",
        "block",
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        input_docs = docs
        docs = staged(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_docs.dtypes
        assert (
            docs.agg(F.sum(length("text"))).first()
            < input_docs.agg(F.sum(length("text"))).first()
        )
    assert docs.filter("n_removed != 'mine' OR n_chars != length(text)").isEmpty()
    first_pieces = pack(spark, docs, sample_dir).filter("start = 0")
    assert (
        first_pieces.count() == docs.count() == docs.select("doc_id").distinct().count()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, sample_dir, name, stage):
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENTS.schema), sample_dir).collect()
        == []
    )

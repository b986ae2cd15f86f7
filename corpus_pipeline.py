"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` with the documents that the stage
before it kept.  All but the last return the columns of ``docs``.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.mixing import mix_sources
from tarn.llm.near_dedup import near_duplicate_classes
from tarn.llm.packing import pack_documents
from tarn.llm.queries import VOCABULARY, source_weight
from tarn.llm.secret_scan import find_secrets, mask_spans
from tarn.llm.text_quality import clean_lines
from tarn.llm.words import vocabulary_path
from tarn.session import build_session, scratch_path


def with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """Replace the text, and its length where the table has one."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*columns)


def with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a number for each row, and store the result, so that
    rows keep their number however often they are read.  Document ids may be
    null or repeated."""
    path = scratch_path(spark, "numbered-rows")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete lines of page furniture; drop documents that fail or lose too much."""
    judged = clean_lines(docs).where("quality.kept")
    return with_text(judged, F.col("quality.cleaned"), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id."""
    rows = with_row_key(spark, docs)
    first = F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = (near_duplicate_classes(rows, "row_key").withColumnRenamed("doc_id", "row_key")
            .join(rows.select("row_key", "doc_id"), "row_key")
            .groupBy("class_id").agg(first.alias("row_key")))
    return rows.join(kept, "row_key", "left_semi").select(*docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return with_text(find_secrets(docs), mask_spans(F.col("text"), F.col("secrets")), docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 1, 2, 3 in turn.

    A document taken more than once is that many equal rows.
    """
    rows = with_row_key(spark, docs)
    copies = (mix_sources(rows, source_weight(1, 2, 3), "row_key", draw=F.coalesce("doc_id", "row_key"))
              .where("copies > 0").select("row_key", "copies"))
    return (rows.join(copies, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*docs.columns))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's token pieces in sequences of 4096 ids."""
    return pack_documents(docs, vocabulary_path(VOCABULARY), end_id=1)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mix", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each result is stored
    in the shared scratch folder before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])

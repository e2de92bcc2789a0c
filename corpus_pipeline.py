"""From raw documents to packed training sequences.

    spark-submit --py-files ... or: corpus_pipeline.run(spark, data_dir)

``data_dir`` holds ``documents.parquet`` and ``labels.parquet``. Every stage takes the documents that the
one before kept, written as a table in between, so a stage that fails can start again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.llm.line_dedup import remove_repeated_runs
from lifeboat.llm.mixing import mix_sources
from lifeboat.llm.near_dup import near_duplicates
from lifeboat.llm.packing import pack_documents
from lifeboat.llm.quality_model import score_quality, train_quality_model
from lifeboat.llm.staging import Staging, working_space
from lifeboat.llm.text import word_count


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on all labels, rejects."""
    model = train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    judged = score_quality(docs.select(F.struct(*docs.columns).alias("document"), "text"), model)
    return judged.where("predicted = 1").select("document.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of passages; documents that lose all their words go."""
    cleaned = remove_repeated_runs(docs).where(F.col("removed_lines").isNull() | (word_count(F.col("text")) > 0))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest doc_id, null last.

    Rows are numbered first, since several can have the same doc_id or none.
    """
    rows = Staging(spark).write(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source gives its share of words.

    Rows are numbered first, since several can have the same doc_id or none.
    """
    rows = Staging(spark).write(docs.withColumn("_row", F.monotonically_increasing_id()))
    copies = mix_sources(rows, row="_row").where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of fixed length.

    The pieces carry their ids: earlier stages changed the texts, so nothing else gives them back.
    """
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("source mix", mix_by_source),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    staging = Staging(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        with working_space(spark):
            done = staging.write(stage(spark, docs, data_dir))
        staging.drop(docs)
        docs = done
    return docs

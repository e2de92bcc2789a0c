"""Corpus jobs: each reads the tables of a data folder and applies one operator to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.llm import (
    exact_dedup,
    language_id,
    licenses,
    line_dedup,
    lm_scoring,
    mixing,
    near_dup,
    nearest,
    packing,
    quality_model,
    quality_rules,
    resampling,
)
from lifeboat.llm.staging import Staging
from lifeboat.llm.text import fold_of


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences of every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the later copies of repeated line runs."""
    return line_dedup.remove_repeated_runs(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality_model.judge_documents(docs, labels, fold_of(F.col("doc_id"), 5) == 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word runs."""
    return near_dup.near_duplicates(_table(spark, data_dir, "documents"), width=4, percent=85)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    return lm_scoring.score_texts(_table(spark, data_dir, "documents"), fold_of(F.col("doc_id"), 10) == 0)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    return language_id.identify_languages(_table(spark, data_dir, "documents"), fold_of(F.col("doc_id"), 3) == 1)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that they resemble the benchmark's texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    index = Staging(spark).write(nearest.build_index(_table(spark, data_dir, "embeddings")))
    return nearest.nearest(index, index.where(F.col("vec_id") % 50 == 0), k=5)

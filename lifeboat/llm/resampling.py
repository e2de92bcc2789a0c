"""Draws documents that resemble a target collection.

Words and word runs are hashed into a fixed number of buckets. A bucket's gain compares its share in
the target with its share in the documents; a document's weight is the mean gain of its features. A
random Gumbel number is added to each weight, so taking the highest scores draws documents
without replacement in proportion to their weights.

The scores are ranked by parallel sorting by regular sampling: every partition sorts its own rows and
gives away every n-th one; these samples cut the order into segments; each segment is
exchanged and merged on its own, and the sizes of the segments before it complete the ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeboat.llm.staging import Staging

# Samples of the order, and rows of a segment, at most; segments grow where samples would not do.
SAMPLES = 1 << 16
SEGMENT_ROWS = 1 << 18

# Lower-cases A to Z and turns every ASCII character that is no letter or digit into a space.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def features(text: bytes, width: int) -> tuple[int, list[bytes]]:
    """Number of words, and all runs of 1 to ``width`` consecutive words of a UTF-8 text."""
    words = text.translate(_WORD_BYTES).split()
    runs = list(words)
    for n in range(2, width + 1):
        runs += [b" ".join(run) for run in zip(*[words[i:] for i in range(n)])]
    return len(words), runs


def hashed_features(texts: DataFrame, buckets: int, width: int, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``n_words`` and ``buckets``, each feature's bucket as a packed unsigned 32-bit number."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, packed = [], []
            for text in batch.column("_text"):
                words, runs = features(text.as_buffer().to_pybytes(), width)
                counts.append(words)
                packed.append((np.fromiter(map(crc32, runs), "uint32", len(runs)) % buckets).astype("uint32").tobytes())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], names=[*keep, "n_words", "buckets"])

    read = texts.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    fields = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in read.schema.fields[:-1])
    return read.mapInArrow(hash_texts, f"{fields}n_words long, buckets binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket over all rows. Every partition sends one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "int64")
        for batch in batches:
            for row in batch.column("buckets"):
                total += np.bincount(np.frombuffer(row.as_buffer(), "uint32"), minlength=buckets)
        seen = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    result = np.zeros(buckets, "int64")
    for row in hashed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the thousandfold log ratio of its smoothed share in the target and in the documents, rounded down."""
    buckets = len(documents)
    ratio = (target + 1.0) * (documents.sum() + buckets) / ((documents + 1.0) * (target.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], "int64")


def weighted(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """Id, words, ``n_features`` and ``weight``, the mean gain of a document's features rounded down (none: 0)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(row.as_buffer(), "uint32") for row in batch.column("buckets")]
            numbers = np.array([len(row) for row in rows], "int64")
            sums = np.array([gains[row].sum() for row in rows], "int64")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(numbers), pa.array(sums // np.maximum(numbers, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def ranked_by_score(rows: DataFrame, draw: int, total: int) -> DataFrame:
    """Add ``rank``, 1 to ``draw`` by falling ``score``, ties to smaller doc_id; later rows get null.

    ``rows`` is a stored table of ``total`` rows with a unique ``_place``, which settles full ties.
    """
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("_place")]
    step = max(1, total // SAMPLES)

    def regular_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange((-seen - step // 2 - 1) % step, batch.num_rows, step)))
            seen += batch.num_rows

    key = rows.select("score", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "_place")
    runs = key.sortWithinPartitions(F.col("score").desc(), "doc_id", "_place")
    samples = runs.mapInArrow(regular_samples, runs.schema).toArrow()
    score, doc_id, place = (samples.column(c).to_numpy() for c in ("score", "doc_id", "_place"))
    sorted_samples = np.lexsort((place, doc_id, -score))
    segments = max(1, min(len(sorted_samples), -(-total // SEGMENT_ROWS)))
    cuts = sorted_samples[[len(sorted_samples) * i // segments for i in range(1, segments)]]
    cut_keys = [column[cuts] for column in (-score, doc_id, place)]

    def find_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(2**63 - 1).to_numpy()
            keys = [-batch.column("score").to_numpy(), ids, batch.column("_place").to_numpy()]
            both = np.lexsort([np.concatenate(pair) for pair in zip(cut_keys[::-1], keys[::-1])])
            passed = np.cumsum(both < len(cuts))
            found = np.empty(len(both), "int64")
            found[both] = passed
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[len(cuts):])], names=[*batch.schema.names, "_segment"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    dealt = rows.mapInArrow(find_segment, f"{fields}, _segment long")
    sizes = dict(dealt.groupBy("_segment").count().collect())
    before = np.cumsum([0, *[sizes.get(i, 0) for i in range(segments)]])
    drawn = int(np.searchsorted(before, draw, "left"))  # segments that hold ranks up to ``draw``
    offset = F.element_at(F.array(*[F.lit(int(n)) for n in before[:drawn]] or [F.lit(0)]), (F.col("_segment") + 1).cast("int"))
    place = F.row_number().over(Window.partitionBy("_segment").orderBy(*order)) + offset
    first = dealt.where(F.col("_segment") < drawn).withColumn("rank", place.cast("long"))
    rest = dealt.where(F.col("_segment") >= drawn).withColumn("rank", F.lit(None).cast("long"))
    return first.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank"))).unionByName(rest).drop("_segment")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, width: int = 1, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words so that they resemble ``target``.

    Returns every document: doc_id, n_features, weight, score and ``rank``, its place in the draw
    (null: not drawn). Only ``doc_id`` and ``text`` are read. A null text has no words. Rows that
    repeat are documents of their own. An empty target is as good as one with even shares.
    """
    spark: SparkSession = documents.sparkSession
    store = Staging(spark)
    hashed = store.write(hashed_features(documents.select(F.col("doc_id").cast("long"), "text"), buckets, width, ["doc_id"]))
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_features(target, buckets, width, []), buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = store.write(weighted(hashed, gains).select(
        "*", (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score"), F.monotonically_increasing_id().alias("_place")))
    store.drop(hashed)
    eligible = F.col("n_words") >= min_words
    total = scored.where(eligible).count()
    ranked = ranked_by_score(scored.where(eligible), percent * total // 100, total)
    others = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")

"""Exact deduplication by naming blocks.

A text is cut into blocks of a fixed size and every distinct block gets an integer name. Then
neighbouring names are paired and every distinct pair gets a name, and so on until each text has
one name. Equal names mean equal texts, and different names different texts: names are given to
distinct contents, never to hashes of them.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.llm.staging import Staging
from lifeboat.llm.text import without_spaces

BLOCK_CHARS = 8192


def _blocks(flat):
    """Blocks of a text; an empty text has one empty block."""
    cut = F.regexp_extract_all(flat, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.when(flat == "", F.array(F.lit(""))).otherwise(cut)


def _mark(block, seed: int):
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _named(contents: DataFrame, keys: list[str]) -> DataFrame:
    """Number the distinct rows of ``contents`` in sorted order within each shuffle partition."""
    return contents.distinct().sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _block_names(staging: Staging, flats: DataFrame) -> tuple[DataFrame, int]:
    """Names of all distinct blocks, looked up by a 128-bit mark that is checked to be unique.

    Whole blocks are compared once, when they are made distinct. If two distinct blocks ever
    shared a mark, marks of another seed are taken.
    """
    for seed in count():
        blocks = flats.select(F.explode(_blocks(F.col("flat"))).alias("block"))
        marked = blocks.select(_mark(F.col("block"), seed).alias("mark"), "block").select("mark.a", "mark.b", "block")
        names = staging.write(_named(marked, ["a", "b", "block"]).select("a", "b", "name"))
        if names.groupBy("a", "b").count().where("count > 1").isEmpty():
            return names, seed
        staging.drop(names)


def _text_names(staging: Staging, parts: DataFrame) -> DataFrame:
    """From (row, n_blocks, place, name) of blocks to one (row, n_blocks, name) a text.

    Texts of equal block counts finish in the same round, so (n_blocks, name) identifies a text.
    """
    parts = staging.write(parts.withColumn("left", F.col("n_blocks")))
    done = [parts.where("left = 1").select("row", "n_blocks", "name")]
    parts = parts.where("left > 1")
    while not parts.isEmpty():
        odd = F.col("place") % 2 == 1
        pairs = staging.write(
            parts.groupBy("row", "n_blocks", "left", F.floor(F.col("place") / 2).alias("place")).agg(
                F.max(F.when(~odd, F.col("name"))).alias("first"),
                F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("second"),
            )
        )
        names = _named(pairs.select("first", "second"), ["first", "second"])
        parts = staging.write(
            pairs.join(names, ["first", "second"])
            .select("row", "n_blocks", F.ceil(F.col("left") / 2).cast("int").alias("left"), "place", "name")
        )
        staging.drop(pairs)
        done.append(parts.where("left = 1").select("row", "n_blocks", "name"))
        parts = parts.where("left > 1")
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    return whole


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find texts that are equal once all white space is deleted.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row for each input row:
    doc_id, keep_id (the row that stays: most characters in the original text, then smallest
    doc_id), group_size, kept, text_sha256 (of the text without white space).

    A null text counts as empty, and all empty texts are equal. Of rows that repeat the doc_id and
    the length of the one that stays, all are marked as kept. An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession)
    flats = docs.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), without_spaces(F.col("text")).alias("flat")
    )
    names, seed = _block_names(staging, flats)
    rows = staging.write(
        flats.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "chars", F.sha2("flat", 256).alias("text_sha256"),
            F.transform(_blocks(F.col("flat")), lambda block: _mark(block, seed)).alias("marks"),
        )
    )
    parts = (
        rows.select("row", F.size("marks").alias("n_blocks"), F.posexplode("marks").alias("place", "mark"))
        .select("row", "n_blocks", "place", "mark.a", "mark.b")
        .join(names, ["a", "b"]).select("row", "n_blocks", "place", "name")
    )
    members = staging.write(_text_names(staging, parts).join(rows.drop("marks"), "row"))
    groups = members.groupBy("n_blocks", "name").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("less"), "doc_id")).alias("best"),
    )
    keep_id = F.col("best.doc_id")
    return members.join(groups, ["n_blocks", "name"]).select(
        "doc_id", keep_id.alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(keep_id) & (F.col("chars") == -F.col("best.less"))).alias("kept"), "text_sha256",
    )

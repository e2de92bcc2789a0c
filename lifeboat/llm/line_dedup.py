"""Removal of repeated line runs, found with a suffix array over line ids.

Every suffix of a document's line sequence is ranked by its first 1, 2, 4, ... lines (prefix
doubling): the rank of twice the length is the place of the pair (own rank, rank of the suffix that
many lines later) among all distinct pairs. Suffixes that share a prefix are an interval of the
suffix array; for a prefix of any length m, two overlapping ranks identify the interval. In each
interval the first occurrence stays and the run is deleted from the later ones.

Only runs seen twice go on to the next doubling, and a run is long enough once it has
``min_words`` words, so the number of doublings depends on ``min_words`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.llm.staging import Staging
from lifeboat.llm.text import fingerprint, word_count

MIN_WORDS = 50

# Bits of the bitmap of changed documents (8 MB), and of each of its rows, as Spark builds them.
BITMAP_BITS = 1 << 26
BITMAP_PART = 1 << 15


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _text_mark():
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_mark")


def _line_table(docs: DataFrame) -> DataFrame:
    """One row a document: its lines that have words, as (line_no, n_words, mark_a, mark_b)."""
    described = F.transform(
        _lines(F.col("text")),
        lambda line, i: F.struct(i.alias("line_no"), word_count(line).alias("n_words"), *fingerprint(line)),
    )
    return (
        docs.select("doc_id", _text_mark(), F.filter(described, lambda x: x["n_words"] > 0).alias("lines"))
        .groupBy("doc_id", "text_mark").agg(F.first("lines").alias("lines"))
        .where(F.size("lines") > 0)
        .withColumn("row", F.monotonically_increasing_id())
    )


def _sorted_names(df: DataFrame, keys: list[str]) -> DataFrame:
    """Order-preserving ranks of the key tuples that occur at least twice."""
    repeated = df.groupBy(*keys).count().where("count > 1").select(*keys)
    return repeated.orderBy(*keys).withColumn("rank", F.monotonically_increasing_id())


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words from each line on, and up to each line.

    A repeated run of enough words is exactly the union of such runs inside it.
    """
    by_doc = Window.partitionBy("row")
    reach = min_words - 1
    later = by_doc.orderBy("words_before").rangeBetween(1, reach)
    earlier = by_doc.orderBy("words_through").rangeBetween(-reach, -1)
    sized = lines.select(
        "doc_id", "row", "place",
        F.when(F.col("words_before") + min_words <= F.col("words"), F.count("*").over(later) + 1).alias("ahead"),
        F.when(F.col("words_through") >= min_words, F.count("*").over(earlier) + 1).alias("back"),
    )
    ahead = sized.where("ahead is not null").select("doc_id", "row", "place", F.col("ahead").alias("length"))
    back = sized.where("back is not null").select(
        "doc_id", "row", (F.col("place") - F.col("back") + 1).alias("place"), F.col("back").alias("length")
    )
    return ahead.union(back).distinct()


def _suffix_ranks(staging: Staging, lines: DataFrame, min_words: int) -> DataFrame:
    """(row, place, step, rank): ranks of all suffixes by their first 2**step lines, where repeated."""
    ids = _sorted_names(lines, ["mark_a", "mark_b"])
    ranks = staging.write(lines.join(ids, ["mark_a", "mark_b"]).select("row", "place", F.lit(0).alias("step"), "rank"))
    steps = [ranks]
    for step in range(1, max(1, min_words).bit_length()):
        half = 2 ** (step - 1)
        ahead = Window.partitionBy("row").orderBy("place").rangeBetween(half, half)
        pairs = ranks.withColumn("rank_after", F.first("rank").over(ahead)).where("rank_after is not null")
        pairs = pairs.withColumnRenamed("rank", "rank_here")
        names = _sorted_names(pairs, ["rank_here", "rank_after"])
        ranks = staging.write(
            pairs.join(names, ["rank_here", "rank_after"]).select("row", "place", F.lit(step).alias("step"), "rank")
        )
        steps.append(ranks)
        if ranks.isEmpty():
            break
    table = steps[0]
    for more in steps[1:]:
        table = table.union(more)
    return table


def _later_copies(windows: DataFrame, ranks: DataFrame) -> DataFrame:
    """Windows whose lines occur earlier: in a smaller (doc_id, row), or further up in the document."""
    start, end = ranks.withColumnRenamed("rank", "rank_start"), ranks.withColumnRenamed("rank", "rank_end")
    step = F.floor(F.log2(F.col("length"))).cast("int")
    keyed = (
        windows.withColumn("step", step).join(start, ["row", "place", "step"])
        .withColumn("start", F.col("place"))
        .withColumn("place", (F.col("start") + F.col("length") - F.pow(F.lit(2), F.col("step"))).cast("int"))
        .join(end, ["row", "place", "step"])
        .withColumn("at", F.struct("doc_id", "row", "start"))
    )
    interval = ["length", "rank_start", "rank_end"]
    first = keyed.groupBy(*interval).agg(F.min("at").alias("first_at"), F.count("*").alias("copies")).where("copies > 1")
    return keyed.join(first, interval).where("at > first_at").select("row", "start", (F.col("start") + F.col("length")).alias("end"))


def _merged(spans: DataFrame) -> DataFrame:
    """Overlapping or touching spans of a document as one; one sorted array a document."""
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    running = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce((F.col("start") > F.max("end").over(before)).cast("int"), F.lit(1))
    return (
        spans.withColumn("opens", opens).withColumn("island", F.sum("opens").over(running))
        .groupBy("row", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _without(lines, spans):
    """The lines outside the sorted, disjoint (first, last) spans."""
    kept = F.transform(
        F.sequence(F.lit(0), F.size(spans)),
        lambda i: F.struct(
            F.when(i == 0, F.lit(0)).otherwise(F.get(spans, i - 1)["last"] + 1).alias("begin"),
            F.coalesce(F.get(spans, i)["first"], F.size(lines)).alias("stop"),
        ),
    )
    return F.flatten(F.transform(kept, lambda x: F.slice(lines, x["begin"] + 1, F.greatest(x["stop"] - x["begin"], F.lit(0)))))


def _split_by_marks(rows: DataFrame, keys: list[str], wanted: DataFrame, wanted_keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that may have a partner in ``wanted``, and rows that surely have none.

    A bitmap of ``BITMAP_BITS`` hashed keys tells them apart. Its size is fixed, so all tasks get it; a
    row that hits it by chance is among the first.
    """
    def place(names):
        bit = F.pmod(F.xxhash64(*names), F.lit(BITMAP_BITS))
        return F.floor(bit / BITMAP_PART).alias("_part"), (bit % BITMAP_PART).alias("_bit")

    maps = wanted.select(*place(wanted_keys)).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    mapped = rows.select("*", *place(keys)).join(F.broadcast(maps), "_part", "left")
    byte = F.conv(F.hex(F.substring(F.col("_map"), F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.floor(byte / F.pow(F.lit(2), F.col("_bit") % 8)) % 2 == 1, F.lit(False))
    return tuple(mapped.where(c).drop("_part", "_bit", "_map") for c in (hit, ~hit))


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every later copy of a run of whole lines that has at least ``min_words`` words.

    Takes ``doc_id`` and ``text`` and returns all rows and columns of ``docs`` with ``text``
    shortened, plus ``removed_lines``: the deleted (first, last) line numbers, counted from 0.
    Documents are ordered by doc_id; the first occurrence of a run always stays. Lines without
    words neither match nor break a run, and go with the run around them.

    Null and empty texts are returned as they are. Rows equal in doc_id and text are one
    document and change alike. An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession)
    table = staging.write(_line_table(docs))
    by_doc = Window.partitionBy("row")
    so_far = by_doc.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    lines = staging.write(
        table.select("doc_id", "row", F.posexplode("lines").alias("place", "line"))
        .select("doc_id", "row", "place", "line.n_words", "line.mark_a", "line.mark_b")
        .withColumn("words_through", F.sum("n_words").over(so_far))
        .withColumn("words", F.sum("n_words").over(by_doc))
        .withColumn("words_before", F.col("words_through") - F.col("n_words"))
    )
    ranks = _suffix_ranks(staging, lines, min_words)
    spans = _merged(_later_copies(_windows(lines, min_words), ranks))
    line_no = lambda place: F.get("lines", place)["line_no"]
    removed = staging.write(
        spans.join(table, "row").select(
            F.col("doc_id").alias("_doc_id"), F.col("text_mark").alias("_text_mark"),
            F.transform("spans", lambda x: F.struct(
                line_no(x["start"]).alias("first"), line_no(x["end"] - 1).alias("last")
            )).alias("removed_lines"),
        )
    )
    staging.drop(lines, table)
    columns = [c for c in docs.columns if c != "removed_lines"]
    marked = docs.select(*columns, _text_mark().alias("_mark"))
    affected, untouched = _split_by_marks(marked, ["doc_id", "_mark"], removed, ["_doc_id", "_text_mark"])
    same = F.col("_mark").eqNullSafe(F.col("_text_mark")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    rest = F.array_join(_without(_lines(F.col("text")), F.col("removed_lines")), "\n")
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(rest)
    changed = affected.join(removed, same, "left").select(
        *[text.alias(c) if c == "text" else F.col(c) for c in columns], "removed_lines"
    )
    return changed.unionByName(untouched.select(*columns, F.lit(None).cast(changed.schema["removed_lines"].dataType).alias("removed_lines")))

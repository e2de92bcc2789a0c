"""Mixing sources to target weights by entropy balancing.

Each source gets a number of words to reach. Document rates stay as close as possible, in relative
entropy over words, to their base rates; the dual of that problem is convex with one multiplier a
source, and its solution tilts the base rates exponentially: rate = min(limit, base * exp(m)).
Newton steps find the multipliers from sums that Spark takes over all documents. Rates are then
rounded into whole copies.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.llm.ranks import ranked
from lifeboat.llm.staging import Staging
from lifeboat.llm.text import word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_COPIES = 2
TOLERANCE = 1e-9
MAX_STEPS = 60
RANGE = 40.0


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, limit: int = MAX_COPIES) -> DataFrame:
    """Words each source shall give: (source, source_size, target).

    Takes one row (source, source_size) a source. Sources in code-point order, null last, take the
    ``weights`` in turn and split ``share`` of all words by them. A target stops at ``limit`` times its
    source's size; the excess goes to the others by weight until none is above. That is one scale t
    with sum(min(limit * size, t * weight)) = total. Taking sources in the order in which they fill
    up, t is the largest quotient of the words and the weights that are left.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(listed) - 1) % len(weights)
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
        .withColumn("most", limit * F.col("source_size").cast("double"))
        .withColumn("total", share * F.sum("source_size").over(everything))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("scale", words_left / weight_left)
        .withColumn("scale", F.max("scale").over(everything))
        .select("source", "source_size", F.least("most", F.col("scale") * F.col("weight")).alias("target"))
    )


def _tilted(base: Column, multiplier: Column, limit: int) -> Column:
    return F.least(F.lit(float(limit)), base * F.exp(multiplier))


def _multipliers(staging: Staging, words: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """Newton's method on the dual, all sources at once: (source, multiplier).

    The condition solved is log(words given) = log(target); only rates below the limit react to the
    multiplier. A step that would leave the bracket around the solution halves the bracket instead.
    """
    state = targets.where("target > 0").select(
        F.col("source").alias("_source"), "target", F.lit(0.0).alias("multiplier"),
        F.lit(-RANGE).alias("low"), F.lit(RANGE).alias("high"),
    )
    rate = _tilted(F.col("base_rate"), F.col("multiplier"), limit)
    for _ in range(MAX_STEPS):
        given = staging.write(
            words.join(state, F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("_source", "target", "multiplier", "low", "high").agg(
                F.sum(F.col("words") * rate).alias("given"),
                F.sum(F.when(rate < limit, F.col("words") * rate).otherwise(0.0)).alias("slope"),
            )
            .withColumn("open", F.abs(F.col("given") - F.col("target")) > TOLERANCE * F.col("target"))
        )
        short = F.col("given") < F.col("target")
        newton = F.col("multiplier") + F.log(F.col("target") / F.col("given")) * F.col("given") / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        state = (
            given.withColumn("low", F.when(short, F.col("multiplier")).otherwise(F.col("low")))
            .withColumn("high", F.when(short, F.col("high")).otherwise(F.col("multiplier")))
            .withColumn("multiplier", F.when(~F.col("open"), F.col("multiplier")).when(inside, newton)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select("_source", "target", "multiplier", "low", "high")
        )
        if given.where("open").isEmpty():
            break
    return state.select("_source", "multiplier")


def _rounded(strata: pd.DataFrame) -> pd.DataFrame:
    """Whole extra copies for each stratum of one source.

    From long to short documents, the words that rounding leaves over or takes too much pass on to
    the next stratum, so that the source ends close to its target.
    """
    strata = strata.sort_values(["size", "base_rate"], ascending=[False, True], ignore_index=True)
    extra, carried = [], 0.0
    for size, documents, rate in zip(strata["size"], strata["documents"], strata["rate"]):
        due = documents * (rate - math.floor(rate)) * size + carried
        copies = min(max(round(due / size), 0), documents)
        if rate >= MAX_COPIES:
            copies = 0
        carried = due - copies * size
        extra.append(copies)
    return strata.assign(extra=extra)[["source", "size", "base_rate", "rate", "extra"]]


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, base_rate: Column | None = None, row: str = "doc_id") -> DataFrame:
    """Decide how many copies of each document a mix takes.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. ``base_rate`` is an optional
    positive expression for the copies of a document that a mix without targets would take (1 by
    default). ``row`` names a column to return in place of ``doc_id``, for tables in which that repeats. Returns one row for each input row: doc_id, source, size (words of the text), source_size,
    target (its source's), copies (0 to 2) and taken (size times copies). Reruns give the same copies.

    Null and empty texts have no words and get no copies. Null is a source of its own, the last one.
    Rows that repeat a document count as further documents. An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession)
    rows = staging.write(docs.select(
        F.col(row).alias("doc_id"), "source", word_count(F.col("text")).alias("size"),
        (F.lit(1.0) if base_rate is None else base_rate).cast("double").alias("base_rate"),
    ))
    stratum = ["source", "size", "base_rate"]
    strata = staging.write(rows.groupBy(*stratum).agg(F.count("*").alias("documents")))
    words = F.sum(F.col("size") * F.col("documents"))
    targets = staging.write(source_targets(strata.groupBy("source").agg(words.alias("source_size")), weights, share))
    by_rate = staging.write(strata.groupBy("source", "base_rate").agg(words.alias("words")))
    multipliers = staging.write(_multipliers(staging, by_rate, targets, MAX_COPIES))
    tilted = (
        strata.where("size > 0").join(multipliers, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("rate", _tilted(F.col("base_rate"), F.col("multiplier"), MAX_COPIES))
        .select(*stratum, "documents", "rate")
    )
    copies = tilted.groupBy("source").applyInPandas(
        _rounded, "source string, size long, base_rate double, rate double, extra long"
    )
    copies = copies.select(*[F.col(c).alias(f"_{c}") for c in stratum], "rate", "extra")
    sources = targets.select(F.col("source").alias("_source_of"), "source_size", "target")
    same_stratum = (
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("base_rate") == F.col("_base_rate"))
    )
    taken = F.coalesce(F.floor("rate") + (F.col("rank") < F.col("extra")).cast("int"), F.lit(0)).cast("int")
    return (
        ranked(rows, stratum, ["doc_id"]).join(copies, same_stratum, "left")
        .join(sources, F.col("source").eqNullSafe(F.col("_source_of")))
        .withColumn("copies", taken)
        .select(F.col("doc_id").alias(row), "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )

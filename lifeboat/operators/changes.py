"""Change feeds: latest-wins merges, point-in-time views, version history, late arrivals.

A change is (key, change id, op, changed_at, arrived_at, full new row). The
change that counts for a key is the one with the latest ``changed_at``, ties
going to the larger change id; arrival order never matters. Redelivered changes
(same change id, identical row) are harmless everywhere.

Merges are a single aggregation: every base row and change is wrapped in a
struct whose leading fields are the precedence order, and ``max`` of that
struct per key is the winner. ``max`` is combined map-side, so a key with a
huge number of changes never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.operators.skew import SEGMENT, time_range


def _versioned(df: DataFrame, key: str, attrs: Sequence[str], src: int, changed_at, change_id, op) -> DataFrame:
    return df.select(
        F.col(key),
        F.struct(
            F.lit(src).alias("_src"),
            changed_at.cast("timestamp").alias("_at"),
            change_id.cast("long").alias("_id"),
            op.cast("string").alias("_op"),
            *[F.col(a) for a in attrs],
        ).alias("_v"),
    )


def latest_state(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    attrs: Sequence[str],
    changed_at: str = "changed_at",
    change_id: str = "change_id",
    op: str = "op",
    delete_op: str = "delete",
) -> DataFrame:
    """Rows of ``base`` with ``changes`` applied: one row per key that is present afterwards.

    A key's winning change replaces its row (an insert when the key is new); a
    winning delete removes it; keys without changes keep their base row. Base
    rows sharing a key must be copies.
    """
    b = _versioned(base, key, attrs, 0, F.lit(None), F.lit(None), F.lit("base"))
    c = _versioned(changes, key, attrs, 1, F.col(changed_at), F.col(change_id), F.col(op))
    winners = b.unionByName(c).groupBy(key).agg(F.max("_v").alias("_v"))
    return winners.where(F.col("_v._op") != F.lit(delete_op)).select(key, *[F.col(f"_v.{a}").alias(a) for a in attrs])


def winning_changes(
    changes: DataFrame, key: str, attrs: Sequence[str], changed_at: str = "changed_at", change_id: str = "change_id", op: str = "op"
) -> DataFrame:
    """The winning change per key (deletes included), as key, changed_at, change_id, op and attrs."""
    c = _versioned(changes, key, attrs, 1, F.col(changed_at), F.col(change_id), F.col(op))
    w = c.groupBy(key).agg(F.max("_v").alias("_v"))
    return w.select(
        key,
        F.col("_v._at").alias(changed_at),
        F.col("_v._id").alias(change_id),
        F.col("_v._op").alias(op),
        *[F.col(f"_v.{a}").alias(a) for a in attrs],
    )


def as_of(
    base: DataFrame, changes: DataFrame, key: str, attrs: Sequence[str], moment, changed_at: str = "changed_at", **kw
) -> DataFrame:
    """The state at ``moment``: :func:`latest_state` with only changes made at or before it."""
    upto = changes.where(F.col(changed_at) <= F.lit(moment).cast("timestamp"))
    return latest_state(base, upto, key, attrs, changed_at=changed_at, **kw)


def version_history(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    attrs: Sequence[str],
    changed_at: str = "changed_at",
    change_id: str = "change_id",
    op: str = "op",
    delete_op: str = "delete",
) -> DataFrame:
    """Every version of every key with its validity interval.

    Version 0 is the base row (op ``base``, no change id, open start); each
    change adds a version in (changed_at, change id) order, valid from its
    changed_at to the next version's. Deletes carry null attributes. Keys only
    known from the feed start at version 1. ``changes`` must hold each change once.

    Versions are numbered per key and time range (:mod:`lifeboat.operators.skew`)
    and stitched with per-range counts, so no task sorts a whole key.
    """
    null_attrs = [F.lit(None).cast(base.schema[a].dataType).alias(a) for a in attrs]
    b = base.select(
        key, F.lit(0).alias("_src"), F.lit(None).cast("long").alias(change_id), F.lit("base").alias(op),
        F.lit(None).cast("timestamp").alias("valid_from"), *attrs,
    )
    is_delete = F.col(op) == F.lit(delete_op)
    c = changes.select(
        key, F.lit(1).alias("_src"), F.col(change_id).cast("long").alias(change_id), F.col(op),
        F.col(changed_at).cast("timestamp").alias("valid_from"),
        *[F.when(is_delete, n).otherwise(F.col(a)).alias(a) for a, n in zip(attrs, null_attrs)],
    )
    order = ["_src", "valid_from", change_id]
    tagged = b.unionByName(c).withColumn(SEGMENT, time_range(F.unix_micros("valid_from")))
    within = Window.partitionBy(key, SEGMENT).orderBy(*order)
    numbered = (
        tagged.withColumn("_rn", F.row_number().over(within))
        .withColumn("_next_from", F.lead("valid_from").over(within))
        .withColumn("_next_src", F.lead("_src").over(within))
    )
    ranges = tagged.groupBy(key, SEGMENT).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.max(F.when(F.col("_src") == 0, 1).otherwise(0)).alias("_hb"),
        F.min(F.struct(*order)).alias("_first"),
    )
    by_key = Window.partitionBy(key).orderBy(SEGMENT)
    ranges = ranges.select(
        key, SEGMENT,
        F.coalesce(F.sum("_cnt").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.max("_hb").over(Window.partitionBy(key)).alias("_key_hb"),
        F.lead("_first").over(by_key).alias("_next_first"),
    )
    stitched = numbered.join(ranges, [key, SEGMENT])
    has_next = F.col("_next_src").isNotNull()
    return stitched.select(
        key,
        (F.col("_before") + F.col("_rn") - F.col("_key_hb")).cast("int").alias("version"),
        change_id, op, "valid_from",
        F.when(has_next, F.col("_next_from")).otherwise(F.col("_next_first.valid_from")).alias("valid_to"),
        (~has_next & F.col("_next_first").isNull()).alias("is_current"),
        *attrs,
    )


def late_changes(
    changes: DataFrame,
    key: str,
    changed_at: str = "changed_at",
    change_id: str = "change_id",
    arrived_at: str = "arrived_at",
) -> DataFrame:
    """Changes that arrived after a later-made change of the same key.

    Columns: change id, key, changed_at, arrived_at and ``overtaken_by``, the
    number of later-made changes of the key that arrived earlier. ``changes``
    must hold each change once.

    Lateness is a suffix minimum of arrivals in made order. Each key's changes are cut into ranges
    of the time made and of the time arrived (:mod:`lifeboat.operators.skew`). The changes that
    overtook a late one fall into three groups, counted apart, so that no task holds a whole key:

    - those that arrived in the same range of time,
    - those made in the same range but arrived in an earlier one,
    - those made in a later range and arrived in an earlier one, from counts per pair of ranges.

    Times are compared as microseconds, so the session's time zone has no influence.
    """
    c = changes.select(
        F.col(change_id).alias("_id"), F.col(key).alias("_key"),
        F.unix_micros(F.col(changed_at).cast("timestamp")).alias("_at"),
        F.unix_micros(F.col(arrived_at).cast("timestamp")).alias("_arr"),
    )
    tagged = c.withColumn(SEGMENT, time_range(F.col("_at"))).withColumn("_arr_seg", time_range(F.col("_arr")))
    part = ["_key", SEGMENT]
    later_first = Window.partitionBy(*part).orderBy(F.col("_at").desc(), F.col("_id").desc())
    local_min = F.min("_arr").over(later_first.rowsBetween(Window.unboundedPreceding, -1))
    ranges = tagged.groupBy(*part).agg(F.min("_arr").alias("_range_min"))
    later_ranges = Window.partitionBy("_key").orderBy(F.col(SEGMENT).desc())
    ranges = ranges.select(
        *part, F.min("_range_min").over(later_ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("_later_min")
    )
    flagged = (
        tagged.withColumn("_min_here", local_min)
        .join(ranges, part)
        .withColumn("_late", F.coalesce(F.col("_arr") > F.least("_min_here", "_later_min"), F.lit(False)))
        .drop("_min_here", "_later_min")
    )
    late = flagged.where("_late")

    def count_overtaking(made: str, ties: str, ascending: bool, arrived: str):
        # Grouped step: adds to each late row the weights of the group's rows made later and arrived
        # earlier. Defined here so that it is shipped to executors by value.
        def count(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values([made, ties], ascending=[False, ascending], kind="mergesort")
            arrivals, weights, n = pdf[arrived].to_numpy(), pdf["_weight"].to_numpy(), len(pdf)
            by_arrival = np.lexsort((-np.arange(n), arrivals))
            counts, width = np.zeros(n, "int64"), 1
            while width < n:
                # Merge neighbouring blocks of the made order: rows of the right one see the left one's earlier arrivals.
                merged = by_arrival[np.argsort(by_arrival // (2 * width), kind="stable")]
                left = merged // width % 2 == 0
                seen = np.concatenate([[0], np.cumsum(np.where(left, weights[merged], 0))])
                counts[merged] += np.where(left, 0, seen[1:] - seen[merged // (2 * width) * (2 * width)])
                width *= 2
            return pdf[["_key", "_id", SEGMENT, "_arr_seg"]].assign(_n=counts)[pdf["_late"].to_numpy()]

        return count

    schema = f"_key {c.schema['_key'].dataType.simpleString()}, _id long, {SEGMENT} long, _arr_seg long, _n long"

    def in_groups(rows: DataFrame, groups: list, *order) -> DataFrame:
        wanted = late.select(*groups).distinct()
        return rows.join(wanted, groups, "left_semi").groupBy(*groups).applyInPandas(count_overtaking(*order), schema)

    one = flagged.withColumn("_weight", F.lit(1))
    cells = flagged.groupBy("_key", SEGMENT, "_arr_seg").agg(
        F.count(F.lit(1)).alias("_weight"), F.max("_late").alias("_late"), F.lit(0).cast("long").alias("_id"))
    same_arrival = in_groups(one, ["_key", "_arr_seg"], "_at", "_id", False, "_arr")
    same_made = in_groups(one, part, "_at", "_id", False, "_arr_seg")
    # Within one range of the time made, cells come in falling order of arrival, so that none counts another.
    other_ranges = in_groups(cells, ["_key"], SEGMENT, "_arr_seg", False, "_arr_seg")
    exact = same_arrival.unionByName(same_made).groupBy("_id").agg(F.sum("_n").alias("_inside"))
    return (
        late.join(exact, "_id")
        .join(other_ranges.select("_key", SEGMENT, "_arr_seg", F.col("_n").alias("_across")), ["_key", SEGMENT, "_arr_seg"])
        .select(
            F.col("_id").alias(change_id), F.col("_key").alias(key), F.timestamp_micros("_at").alias(changed_at),
            F.timestamp_micros("_arr").alias(arrived_at), (F.col("_inside") + F.col("_across")).alias("overtaken_by"),
        )
    )

"""Which beginnings conversations share, as a trie of turns with totals per subtree.

A node is a distinct sequence of first turns, named by its depth and two 64-bit marks; the root is
the empty sequence. Totals go up the trie in bands of ``BAND`` depths: a node adds its values only to its
ancestors within the band, which completes the totals of the band for its topmost nodes. These
tops form a trie that is ``BAND`` times less deep and is rolled up the same way; their totals then
go down to the band above. So the number of rounds grows with the logarithm of the longest
conversation, and no row is copied more than ``BAND`` times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.llm.staging import Staging
from lifeboat.llm.text import fingerprint, word_count

BAND = 16
# Turns of one conversation that are put in order together, and ids that share a stretch of text.
STRETCH = 4096
NODE = ["depth", "mark_a", "mark_b"]
SUMS = ["n_leaves", "saved_tokens"]


def in_stretches(rows: DataFrame, stretch: Column, order: list, carried: dict[str, Column]) -> DataFrame:
    """Running aggregates over each conversation in order, without one task for a long conversation.

    ``stretch`` cuts a conversation into consecutive parts, ``order`` sorts a part. Each column
    ``name`` of ``carried`` gets the aggregate of the parts before (``name_before``) and of the part up to
    the row (``name``). ``last`` marks a conversation's last row. ``rows`` is a stored table.
    """
    cut = rows.withColumn("_stretch", stretch)
    inside = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut.groupBy("conv_id", "_stretch").agg(F.count("*").alias("_rows"), *[c.alias(f"_{n}") for n, c in carried.items()])
    again = {n: F.sum if n == "position" else F.bit_xor for n in carried}
    before = parts.select(
        "conv_id", "_stretch", "_rows", F.lead("_stretch").over(Window.partitionBy("conv_id").orderBy("_stretch")).isNull().alias("_final"),
        *[F.coalesce(again[n](f"_{n}").over(earlier), F.lit(0)).alias(f"{n}_before") for n in carried])
    numbered = cut.select("*", F.row_number().over(Window.partitionBy("conv_id", "_stretch").orderBy(*order)).alias("_row"),
                          *[c.over(inside).alias(n) for n, c in carried.items()])
    return numbered.join(before, ["conv_id", "_stretch"]).withColumn(
        "last", F.col("_final") & (F.col("_row") == F.col("_rows"))).drop("_stretch", "_row", "_rows", "_final")


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``position``, 1 for a conversation's first turn, by ``turn``, null first. ``turns`` is a stored table.

    Turns that share a number are ordered by ``mark_a`` and ``mark_b``.
    """
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**60)))
    order = [F.col("turn").asc_nulls_first(), "mark_a", "mark_b"]
    numbered = in_stretches(turns, stretch, order, {"position": F.count("*")})
    return numbered.withColumn("position", F.col("position") + F.col("position_before")).drop("position_before")


def marked_turns(turns: DataFrame, *keep: str) -> DataFrame:
    """Conversation, turn, fingerprint of role and text (null: empty), ``words`` of the text, and ``keep``."""
    content = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *fingerprint(*content), word_count(F.col("text")).alias("words"), *keep)


def prefixes(store: Staging, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation at every depth: the node it passes, its parent's marks, words of the last turn,
    and whether the conversation ends there."""
    numbered = store.write(number_turns(store.write(marked_turns(turns))))
    placed = store.write(numbered.select(
        "conv_id", F.col("position").alias("depth"), "words", *[m.alias(f"own_{m_name}") for m, m_name in zip(
            [F.xxhash64(F.lit(s), "position", "mark_a", "mark_b") for s in (0, 1)], ("a", "b"))]))
    # A node's mark combines its turns' marks, in which the position takes part.
    walked = in_stretches(placed, F.floor(F.col("depth") / STRETCH), ["depth"], {x: F.bit_xor(f"own_{x}") for x in ("a", "b")})
    marks = {x: F.col(x).bitwiseXOR(F.col(f"{x}_before")) for x in ("a", "b")}
    deeper = walked.select(
        "conv_id", "depth", *[m.alias(f"mark_{x}") for x, m in marks.items()],
        *[m.bitwiseXOR(F.col(f"own_{x}")).alias(f"parent_{x}") for x, m in marks.items()], "words", "last")
    zero = F.lit(0).cast("long")
    talked = placed.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    root = conversations.select("conv_id").distinct().join(talked, "conv_id", "left").select(
        "conv_id", *[zero.alias(c) for c in [*NODE, "parent_a", "parent_b", "words"]], F.coalesce("last", F.lit(True)).alias("last"))
    return store.write(deeper.unionByName(root))


def _above(nodes: DataFrame, paths: DataFrame, unit: int, band: Column, within: Column) -> DataFrame:
    """Sums of ``nodes`` for their ancestors in ``band``, found on the path of the nodes' own first conversation."""
    steps = paths.where(F.col("depth") % unit == 0).select(
        "conv_id", F.floor(F.col("depth") / (unit * BAND)).alias("_band"), *[F.col(c).alias(f"_{c}") for c in NODE])
    met = nodes.withColumn("_band", band).join(steps, ["conv_id", "_band"]).where(within)
    return met.groupBy(*[F.col(f"_{c}").alias(c) for c in NODE]).agg(*[F.sum(c).alias(c) for c in SUMS])


def roll_up(store: Staging, nodes: DataFrame, paths: DataFrame, deepest: int, unit: int = 1) -> DataFrame:
    """Subtree totals of ``SUMS`` for ``nodes``, whose depths are multiples of ``unit``."""
    band = F.floor(F.col("depth") / (unit * BAND))
    sums = _above(nodes, paths, unit, band, F.col("_depth") <= F.col("depth"))
    if deepest < unit * BAND:
        return store.write(sums)
    sums = store.write(sums)
    tops = nodes.where(F.col("depth") % (unit * BAND) == 0).select("conv_id", *NODE).join(sums, NODE)
    totals = roll_up(store, store.write(tops), paths, deepest, unit * BAND)
    lower = nodes.select("conv_id", *NODE).join(totals, NODE).where(F.col("depth") > 0)
    return store.write(sums.unionByName(_above(lower, paths, unit, band - 1, F.lit(True))).groupBy(*NODE).agg(
        *[F.sum(c).alias(c) for c in SUMS]))


def ending_ids(paths: DataFrame) -> DataFrame:
    """Ids of the conversations that end at each node, in rising order, as comma-joined ``ids`` of at most
    ``STRETCH`` ids with consecutive numbers ``part``."""
    part = F.floor(F.col("conv_id") / STRETCH).alias("part")
    ids = F.concat_ws(",", F.transform(F.array_sort(F.collect_set("conv_id")), lambda i: i.cast("string")))
    return paths.where("last").groupBy(*NODE, part).agg(ids.alias("ids"))


def digests(parts: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``ids``, read part by part."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in [*NODE, "ids"]]):
                if key == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append([*node, sha.hexdigest()])
                    node, sha = key, hashlib.sha256()
                sha.update(ids.encode())
            yield rows(done)
        yield rows([[*node, sha.hexdigest()]] if node else [])

    def rows(found: list) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        types = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*NODE, "ends_sha256"])

    ordered = parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, mark_a long, mark_b long, ends_sha256 string")


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per node, all numbers long.

    conv_id (the smallest one that begins so), depth, parent_conv_id (the parent's conv_id; root: null),
    n_convs, n_children, n_leaves (childless nodes in the subtree), saved_tokens (words that would be
    processed once instead of once per conversation, summed over the subtree) and ends_sha256, the
    digest of the rising, comma-joined ids of conversations that end here.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. ``conversations`` names
    all conversations, turnless ones included; by default those of ``turns``. Turns count by their
    order, null first; a null role or text is empty; repeated turns are turns of their own. Rows
    without conv_id are left out. Without conversations there is no node.
    """
    store = Staging(turns.sparkSession)
    turns = turns.where("conv_id IS NOT NULL").withColumn("conv_id", F.col("conv_id").cast("long"))
    named = turns if conversations is None else conversations.where("conv_id IS NOT NULL")
    paths = prefixes(store, turns, named.select(F.col("conv_id").cast("long")))
    met = paths.groupBy(*NODE).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        *[F.max(c).alias(c) for c in ("parent_a", "parent_b", "words")])
    met = store.write(met)
    children = met.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("mark_a"), F.col("parent_b").alias("mark_b")).agg(F.count("*").alias("n_children"))
    nodes = store.write(met.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    valued = nodes.select("conv_id", *NODE, (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = roll_up(store, valued, paths, nodes.agg(F.max("depth")).first()[0] or 0)
    ends = digests(ending_ids(paths))
    whole = store.write(nodes.join(totals, NODE).join(ends, NODE, "left"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("mark_a").alias("parent_a"), F.col("mark_b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, ["depth", "parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

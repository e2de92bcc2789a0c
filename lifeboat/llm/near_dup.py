"""Exact similarity join of documents on word shingles, and the groups it links.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a threshold.
No link is lost:

1. Shingles are ordered from rare to frequent, by the number of documents that have them. Two sets
   that are similar enough share one of their first few shingles (prefix filter). A set whose first
   ones occur in no other document has no partner; the shared ones tie the rest into blocks.
2. A block is cut into tiles of bounded size: bands of set sizes. Only tiles whose sizes can reach
   the threshold meet, each pair of tiles in a task of its own.
3. Every set has a bitmap signature, one hashed bit for each shingle. Counting the bits that two
   signatures share bounds the overlap from above; where the bound is high enough, the sorted sets
   are intersected exactly.

Each pair of sets meets in exactly one task, which counts the links of every set. Only links that
connect sets not yet connected are returned themselves, so a group of near copies returns fewer links
than documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.llm.components import connected_components
from lifeboat.llm.staging import Staging
from lifeboat.llm.word_hashes import mix, shingles, slices, word_hashes

BATCH_BYTES = 4 << 20
SALTS = 64
TILE_SHINGLES = 1 << 21
TILE_SETS = 1 << 12
#: Signature bits for each shingle of a tile's largest set.
SIGNATURE = 4
_NAMED = {"doc_id": "int64", "n_shingles": "int64", "node": "int64", "shingles": "binary", "rare": "binary"}


def _sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """The shingle set of each text, in order."""
    sets = []
    for chunk in texts.chunks:
        for start, end in slices(chunk):
            words, bounds = word_hashes(chunk.slice(start, end - start))
            sets += [shingles(words[a:b], width) for a, b in zip(bounds, bounds[1:])]
    return sets


def _shares(distinct: np.ndarray, shares: int) -> np.ndarray:
    """Bounds of each share in sorted hashes; a share is a range of hashes."""
    share = ((distinct >> np.uint64(32)) * np.uint64(shares)) >> np.uint64(32)
    return np.searchsorted(share, np.arange(shares + 1))


def _node(found: np.ndarray) -> int:
    """64-bit name of a shingle set, equal for equal sets."""
    places = np.arange(1, len(found) + 1, dtype=np.uint64)
    return int(mix(np.add.reduce(mix(found ^ mix(places)), keepdims=True)).view(np.int64)[0])


def _asked(width: int, shares: int):
    """For a batch of documents: its distinct shingles, and how many of its documents have each.

    Within a share the low half of the hash is enough: two shingles taken for one look more frequent
    than they are, and at most tie documents that are then compared in vain.
    """

    def run(docs: pa.Table) -> pa.Table:
        distinct, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *_sets(docs["text"], width)]), return_counts=True)
        short, few = distinct.astype(np.uint32), np.minimum(counts, 255).astype(np.uint8)
        bounds = _shares(distinct, shares)
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        return pa.table({
            "batch": pa.array([docs["batch"][0].as_py()] * len(parts), "int64"), "share": pa.array([k for k, _, _ in parts], "int64"),
            "hashes": pa.array([short[a:b].tobytes() for _, a, b in parts], "binary"),
            "counts": pa.array([few[a:b].tobytes() for _, a, b in parts], "binary"),
        })

    return run


def _answered(asked: pa.Table) -> pa.Table:
    """Counts of a share's shingles over all batches, in the order in which each batch asked."""
    hashes = [np.frombuffer(x, np.uint32) for x in asked["hashes"].to_pylist()]
    distinct, places = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.frombuffer(b"".join(asked["counts"].to_pylist()), np.uint8)
    totals = np.minimum(np.bincount(places, counts, len(distinct)), 65535).astype(np.uint16)[places]
    parts = np.split(totals, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({"batch": asked["batch"], "share": asked["share"], "counts": pa.array([t.tobytes() for t in parts], "binary")})


def _named(width: int, percent: int):
    """Names each document's set; keeps the set, and its rare but shared shingles, if it may have a partner."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        if len(docs):
            sets = _sets(docs["text"], width)
            distinct = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]))
            parts = [c for _, c in sorted(zip(answers["share"].to_pylist(), answers["counts"].to_pylist()))]
            counts = np.frombuffer(b"".join(parts), np.uint16)
            for doc_id, found in zip(docs["doc_id"].to_pylist(), sets):
                frequency = counts[np.searchsorted(distinct, found)]
                first = len(found) - -(-percent * len(found) // 100) + 1
                order = np.argsort(frequency, kind="stable")[:first]
                rare = found[order[frequency[order] > 1]]
                kept = (found.tobytes(), rare.tobytes()) if len(rare) else (None, None)
                rows.append((doc_id, len(found), _node(found) if len(found) else None, *kept))
        columns = zip(*rows) if rows else [[]] * len(_NAMED)
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(_NAMED.items(), columns)})

    return run


def _listed(batches):
    """One row (shingle, node) for each rare shingle."""
    for batch in batches:
        rare = [np.frombuffer(x, np.int64) for x in batch["rare"].to_pylist()]
        nodes = np.repeat(batch["node"].to_numpy(), [len(x) for x in rare])
        yield pa.record_batch([pa.array(np.concatenate([np.empty(0, np.int64), *rare])), pa.array(nodes, "int64")], ["shingle", "node"])


def _ties(pairs: DataFrame) -> DataFrame:
    """Ties the nodes of each shingle to its smallest one, in two steps so that a frequent one is spread out."""
    near = pairs.withColumn("hub", F.expr(f"min(node) OVER (PARTITION BY shingle, pmod(node, {SALTS}))"))
    hubs = near.select("shingle", "hub").distinct().selectExpr("min(hub) OVER (PARTITION BY shingle) AS a", "hub AS b")
    return near.select(F.col("hub").alias("a"), F.col("node").alias("b")).union(hubs).where("a <> b").distinct()


def _banded(sizes: DataFrame, percent: int) -> DataFrame:
    """For each set size of a block: the tiles that its sets fill, and the tiles that they have to meet.

    Tiles follow each other by set size. A size with many sets fills several tiles (``first`` to
    ``last``); ``low`` to ``high`` are the tiles of all sizes within the threshold.
    """
    share = F.col("count") * F.greatest(F.col("n_shingles") / TILE_SHINGLES, F.lit(1 / TILE_SETS))
    smaller = Window.partitionBy("block").orderBy("n_shingles").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sizes.groupBy("block", "n_shingles").count().withColumn("share", share)
        .withColumn("before", F.coalesce(F.sum("share").over(smaller), F.lit(0.0)))
        .withColumn("first", F.floor("before"))
        .withColumn("last", F.greatest("first", F.ceil(F.col("before") + F.col("share")) - 1))
    )
    reach = math.log(100 / percent) + 1e-9
    near = f"OVER (PARTITION BY block ORDER BY ln(n_shingles) RANGE BETWEEN {reach}D PRECEDING AND {reach}D FOLLOWING)"
    return placed.select("block", "n_shingles", "first", "last", F.expr(f"min(first) {near}").alias("low"), F.expr(f"max(last) {near}").alias("high"))


def _tiled(batches):
    """Sends each set to every pair of tiles that it has to meet in."""
    for batch in batches:
        rows = {"block": [], "first": [], "second": [], "own": [], "node": [], "shingles": []}
        for node, block, own, low, high, found in zip(*[batch[c].to_pylist() for c in ("node", "block", "tile", "low", "high", "shingles")]):
            for other in range(low, high + 1):
                for name, value in zip(rows, (block, min(own, other), max(own, other), own, node, found)):
                    rows[name].append(value)
        yield pa.record_batch([pa.array(v, "binary" if k == "shingles" else "int64") for k, v in rows.items()], list(rows))


def _signatures(shingle: np.ndarray, owner: np.ndarray, n: int, largest: int) -> np.ndarray:
    """A bitmap for each set, as a column of 64-bit words."""
    words = max(1, SIGNATURE * largest + 63 >> 6)
    bit = mix(shingle) % np.uint64(64 * words)
    bits = np.zeros((words, n), np.uint64)
    np.bitwise_or.at(bits, ((bit >> np.uint64(6)).astype(np.int64), owner), np.uint64(1) << (bit & np.uint64(63)))
    return bits


def linked(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None, counts: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs of at least ``percent`` similarity do.

    ``sets`` are sorted arrays, ordered by length. With ``side`` (0 or 1 for each set) only sets of
    different sides are compared. Every similar pair is added to ``counts`` at both of its sets.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    counts = np.zeros(n, np.int64) if counts is None else counts
    together, ends = np.concatenate([np.empty(0, np.uint64), *sets]), np.cumsum(sizes)
    bits = _signatures(together, np.repeat(np.arange(n), sizes), n, int(sizes.max(initial=0)))
    filled = np.bitwise_count(bits).sum(axis=0, dtype=np.int64)
    distinct, shingle = np.unique(together, return_inverse=True)
    here, group, links = np.zeros(len(distinct), np.int32), np.arange(n), []
    for i in range(1, n):
        start = np.searchsorted(sizes[:i], -(-percent * sizes[i] // 100))
        others = np.arange(start, i)
        if side is not None:
            others = others[side[start:i] != side[i]]
        if len(others) == 0:
            continue
        # A set's shingles whose bits the other lacks are not shared.
        both = np.bitwise_count(bits[:, others] & bits[:, i, None]).sum(axis=0, dtype=np.int64)
        bound = np.minimum(sizes[others] - filled[others], sizes[i] - filled[i]) + both
        needed = -(-percent * (sizes[others] + sizes[i]) // (100 + percent))
        others, needed = others[bound >= needed], needed[bound >= needed]
        if len(others) == 0:
            continue
        own = shingle[ends[i] - sizes[i] : ends[i]]
        here[own] = 1
        if others[-1] - others[0] + 1 == len(others):
            met = here[shingle[ends[others[0]] - sizes[others[0]] : ends[others[-1]]]]
        else:
            met = here[np.concatenate([shingle[ends[j] - sizes[j] : ends[j]] for j in others])]
        here[own] = 0
        overlap = np.add.reduceat(met, np.cumsum(sizes[others]) - sizes[others])
        alike = others[overlap >= needed]
        counts[i] += len(alike)
        counts[alike] += 1
        while len(alike := alike[group[alike] != group[i]]):
            links.append((int(alike[0]), i))
            group[group == group[i]] = group[alike[0]]
    return links


def _compared(percent: int):
    """Compares the sets of a tile, or those of two tiles with each other.

    Returns connecting links (a, b), and for each linked set a row (a, null, n_links).
    """

    def run(tile: pa.Table) -> pa.Table:
        known = dict(zip(tile["node"].to_pylist(), zip(tile["own"].to_pylist(), tile["shingles"].to_pylist())))
        nodes = sorted(known, key=lambda n: (len(known[n][1]), n))
        first, second = tile["first"][0].as_py(), tile["second"][0].as_py()
        side = None if first == second else np.array([int(known[n][0] == second) for n in nodes])
        counts = np.zeros(len(nodes), np.int64)
        found = linked([np.frombuffer(known[n][1], np.uint64) for n in nodes], percent, side, counts)
        rows = [(nodes[i], nodes[j], None) for i, j in found] + [(n, None, int(c)) for n, c in zip(nodes, counts) if c]
        return pa.table({k: pa.array([r[i] for r in rows], "int64") for i, k in enumerate(("a", "b", "n_links"))})

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar shingle sets, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored. A document's set holds its distinct runs
    of ``width`` words, A to Z in lower case; with fewer words, all of them are one run. Two documents
    are linked when 100 * intersection >= ``percent`` * union. Returns one row for each input row:
    doc_id, n_shingles, component_id (the smallest doc_id of its group) and n_links: with how many
    different other sets the document's set is linked.

    Null texts and texts without words are linked with nothing and form groups of their own.
    Repeated rows are copies of each other. An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = size // BATCH_BYTES + 1
    shares = -(-batches // 4)
    dealt = docs.select(
        F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(batches)).alias("batch")
    )
    asked = dealt.groupBy("batch").applyInArrow(_asked(width, shares), "batch long, share long, hashes binary, counts binary")
    answers = asked.groupBy("share").applyInArrow(_answered, "batch long, share long, counts binary")
    named = staging.write(
        dealt.groupBy("batch").cogroup(answers.groupBy("batch"))
        .applyInArrow(_named(width, percent), "doc_id long, n_shingles long, node long, shingles binary, rare binary")
    )
    rows = named.select("doc_id", "n_shingles", "node")
    candidates = named.where("rare IS NOT NULL")
    pairs = candidates.select("node", "rare").mapInArrow(_listed, "shingle long, node long").distinct()
    blocks = connected_components(staging, _ties(pairs)).withColumnRenamed("component", "block")
    sizes = candidates.select("node", "n_shingles").distinct().join(blocks, "node")
    sets = candidates.groupBy("node").agg(F.first("shingles").alias("shingles"), F.first("n_shingles").alias("n_shingles"))
    members = sets.join(blocks, "node").join(_banded(sizes, percent), ["block", "n_shingles"])
    tile = F.col("first") + F.pmod("node", F.col("last") - F.col("first") + 1)
    compared = staging.write(
        members.select("node", "block", tile.alias("tile"), "low", "high", "shingles")
        .mapInArrow(_tiled, "block long, first long, second long, own long, node long, shingles binary")
        .groupBy("block", "first", "second").applyInArrow(_compared(percent), "a long, b long, n_links long")
    )
    groups = connected_components(staging, compared.where("b IS NOT NULL").select("a", "b"))
    degrees = compared.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    found = rows.join(groups, "node", "left").join(degrees, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = found.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )

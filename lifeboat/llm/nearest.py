"""Nearest neighbours by cosine, found with one-bit codes.

Every vector is scaled to length 1, turned by a random rotation and stored as the signs of its
components, one bit each, with a correction scalar: how much of the vector its signs explain. The
inner product of a turned query with the signs, divided by the scalar, estimates the cosine, and the
scalar also bounds the estimate's error. Only vectors whose bound reaches the best ones found so far
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.llm.staging import Staging

# Width of the error bound in standard deviations of the estimate.
CERTAINTY = 2.5
# Queries that are held in memory at a time take at most so many bytes.
QUERY_BYTES = 16 << 20
# Queries that are compared with a batch of vectors at a time.
SLICE = 128
# Pairs of vectors that are compared exactly at a time.
PAIRS = 1 << 14


def rotation(dimension: int, seed: int) -> np.ndarray:
    """A random rotation, the same for everyone who gives the same seed."""
    basis, scale = np.linalg.qr(np.random.default_rng([seed, dimension]).standard_normal((dimension, dimension)))
    return (basis * np.sign(np.diag(scale))).astype("float32")


def _matrix(column, dimension: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles.

    Each row is divided by a power of two, which is exact and leaves cosines as they are, so that
    squares stay finite.
    """
    values = column.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(-1, dimension)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, initial=0))[1][:, None])


def build_index(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", seed: int = 0) -> DataFrame:
    """The vectors with their length, norm, one-bit ``code`` and correction scalar ``fit``.

    Left out are rows without id and vectors that are null, empty, zero or hold a null or
    non-finite component. Other columns don't matter. Nothing is fitted, so every row is coded alone.
    """
    usable = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding")
    ).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    ).withColumn("dimension", F.size("embedding"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("dimension").to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                values = _matrix(part.column("embedding"), size)
                turned = _unit(values) @ turns.setdefault(int(size), rotation(int(size), seed))
                codes = np.packbits(turned > 0, axis=1)
                fits = np.abs(turned).sum(axis=1) / np.sqrt(size)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(fits.astype("float64"))],
                    names=["vec_id", "embedding", "dimension", "code", "fit"])

    return usable.mapInArrow(encode, "vec_id long, embedding array<double>, dimension int, code binary, fit double")


def _unit(values: np.ndarray) -> np.ndarray:
    return (values / np.sqrt((values ** 2).sum(axis=1))[:, None]).astype("float32")


def _cosines(queries: np.ndarray, q: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Exact cosines of the pairs of rows ``q`` and ``v``, some at a time. Equal vectors tie exactly."""
    product = lambda a, b: np.einsum("ij,ij->i", a, b)
    norms = np.sqrt(product(queries, queries)), np.sqrt(product(vectors, vectors))
    dots = [product(queries[q[i:i + PAIRS]], vectors[v[i:i + PAIRS]]) for i in range(0, len(q), PAIRS)]
    return np.concatenate([np.empty(0), *dots]) / (norms[0][q] * norms[1][v])


def _first_of_equals(values: np.ndarray, ids: np.ndarray, kept: int) -> np.ndarray:
    """Places of the ``kept`` smallest ids of every distinct vector: later ones lose every tie."""
    _, group = np.unique(np.ascontiguousarray(values).view(f"V{values.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    starts = np.searchsorted(group[order], group[order])
    return order[np.arange(len(order)) - starts < kept]


def _searcher(query_ids: np.ndarray, queries: np.ndarray, k: int, seed: int):
    """Task that returns each query's ``k`` nearest vectors among the partition's rows."""
    size = queries.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = _unit(queries) @ rotation(size, seed)
        scores = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), np.iinfo("int64").max)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, values = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"), size)
            kept = _first_of_equals(values, ids, k + 1)
            ids, values, fits = ids[kept], values[kept], batch.column("fit").to_numpy()[kept].astype("float32")
            packed = np.frombuffer(b"".join(batch.column("code").to_pylist()), "uint8").reshape(batch.num_rows, -1)[kept]
            signs = np.unpackbits(packed, axis=1, count=size).astype("float32") * 2 - 1
            spread = CERTAINTY * np.sqrt(np.maximum(1 - fits ** 2, 0)) / fits / np.sqrt(max(size - 1, 1)) + 1e-5
            for start in range(0, len(queries), SLICE):
                part = slice(start, start + SLICE)
                estimate = turned[part] @ signs.T / np.sqrt(size) / fits
                own = query_ids[part, None] == ids
                # The best estimates come first: their exact cosines tell what the others have to reach.
                estimate[own] = -np.inf
                tried = min(2 * k, len(ids))
                likely = np.argpartition(estimate, -tried, axis=1)[:, -tried:]
                q = np.repeat(np.arange(len(likely)), tried)
                sure = np.where(np.isinf(np.take_along_axis(estimate, likely, 1)), -np.inf,
                                _cosines(queries[part], q, values, likely.ravel()).reshape(likely.shape))
                sure = np.sort(np.concatenate([sure, scores[part]], axis=1), axis=1)
                reached = sure[:, -k] - 1e-9
                q, v = np.nonzero((estimate + spread >= reached[:, None]) & ~own)
                exact = _cosines(queries[part], q, values, v)
                enough = exact >= reached[q]
                q, v, exact = q[enough], v[enough], exact[enough]
                q = np.concatenate([q, np.repeat(np.arange(len(own)), k)])
                exact = np.concatenate([exact, scores[part].ravel()])
                near = np.concatenate([ids[v], found[part].ravel()])
                order = np.lexsort((near, -exact, q))
                first = np.searchsorted(q[order], np.arange(len(own)))
                best = order[first[:, None] + np.arange(k)]
                scores[part], found[part] = exact[best], near[best]
        q, place = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[q]), pa.array(found[q, place]), pa.array(scores[q, place])], names=["query_id", "vec_id", "score"])

    return search


def nearest(index: DataFrame, queries: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Each query's ``k`` nearest vectors of ``index``: query_id, rank from 1, vec_id, score (the exact cosine).

    Both frames come from :func:`build_index` with the same ``seed`` and are read repeatedly, so pass
    stored ones. A query's own id is no candidate; ties go to the smaller id; vectors of another
    length are not compared. Queries that share an id count once. Queries are taken in blocks of at
    most ``QUERY_BYTES``; every block is compared with all rows where they lie, and only the
    ``k`` best of each partition are exchanged.
    """
    store = Staging(index.sparkSession)
    asked = queries.select("vec_id", "embedding", "dimension").dropDuplicates(["vec_id"])
    sizes = {r["dimension"]: r["count"] for r in asked.groupBy("dimension").count().collect()}
    schema, parts = "query_id long, vec_id long, score double", []
    for size, count in sizes.items():
        blocks = -(-count * size * 8 // QUERY_BYTES)
        for block in range(blocks):
            here = asked.where((F.col("dimension") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
            if not here.num_rows:
                continue
            task = _searcher(here.column("vec_id").to_numpy(), _matrix(here.column("embedding").combine_chunks(), size), k, seed)
            rows = index.where(F.col("dimension") == size).select("vec_id", "embedding", "code", "fit")
            parts.append(store.write(rows.mapInArrow(task, schema)))
    found = parts[0] if parts else index.sparkSession.createDataFrame([], schema)
    for part in parts[1:]:
        found = found.unionByName(part)
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

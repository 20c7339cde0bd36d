"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve; several projections, each with a shift
of its own, give several orderings in which near vectors tend to stay near. Every ordering is cut into blocks by range.
A query meets the vectors in a window around its own place in each ordering, and the best of all windows
are merged by their exact inner products. The width of the windows is fitted on a bounded sample, so that the share
of true neighbours found there reaches a target: clustered vectors need narrow windows, and vectors
without any structure need wide ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.frames import kept_result, read_corpus

CURVES = 4
#: Dimensions and bits per dimension of each curve; a key has their product in bits.
DIMENSIONS, BITS = 10, 6
#: Vectors that projections, blocks and windows are fitted on at most.
SAMPLE = 4096
#: Share of the sample's true neighbours that the windows must hold.
TARGET_RECALL = 0.95
BLOCK_ROWS = 16384


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of grid cells (rows of unsigned coordinates below 2^bits)."""
    x = cells.astype(np.uint64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns and mirrorings of each finer level
        low = np.uint64(q - 1)
        for axis in x:
            high = (axis & np.uint64(q)) != 0
            swap = np.where(high, np.uint64(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where((x[-1] & np.uint64(q)) != 0, np.uint64(q - 1), np.uint64(0))
        q >>= 1
    x ^= turn
    key = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << np.uint64(1)) | ((axis >> np.uint64(bit)) & np.uint64(1))
    return key.astype(np.int64)


class Curves:
    """The fitted orderings: projections, the quantiles of their keys, and the width of the windows."""

    def __init__(self, sample: np.ndarray, longest: float, neighbours: int, seed: int = 7):
        self.longest = longest
        rng = np.random.default_rng(seed)
        size = sample.shape[1] + 1
        self.axes = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :DIMENSIONS] for _ in range(CURVES)]
        lifted = self._lifted(sample)
        seen = [lifted @ axes for axes in self.axes]
        self.middle = [x.mean(0) for x in seen]
        self.spread = [np.maximum(x.std(0), 1e-9) for x in seen]
        self.shift = [rng.uniform(-0.5, 0.5, x.shape[1]) for x in seen]
        self.quantiles = [np.sort(x) for x in self._keys(lifted)]
        self.width = self._fitted_width(sample, neighbours)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        """One more coordinate makes all vectors equally long, so that the largest inner product is the nearest."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1, keepdims=True)))
        return np.concatenate([scaled, rest], axis=1)

    def _keys(self, lifted: np.ndarray) -> list[np.ndarray]:
        out = []
        for axes, middle, spread, shift in zip(self.axes, self.middle, self.spread, self.shift):
            z = (lifted @ axes - middle) / spread + shift
            cells = np.clip((z + 3) / 6 * 2**BITS, 0, 2**BITS - 1)
            out.append(hilbert_keys(cells.astype(np.int64), BITS))
        return out

    def places(self, vectors: np.ndarray, query: bool = False) -> list[np.ndarray]:
        """For each curve the share of the sample that lies before each vector."""
        if query:
            vectors = vectors * (self.longest / np.linalg.norm(vectors, axis=1, keepdims=True))
        return [(np.searchsorted(q, k, "left") + np.searchsorted(q, k, "right")) / 2 / len(q)
                for q, k in zip(self.quantiles, self._keys(self._lifted(vectors)))]

    def windows(self, places: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last block that a window around each place touches."""
        low = np.clip(places - self.width / 2, 0, 1 - self.width)
        return (np.floor(low * blocks).astype(int),
                np.minimum(np.ceil((low + self.width) * blocks).astype(int), blocks) - 1)

    def _fitted_width(self, sample: np.ndarray, neighbours: int) -> float:
        asked = sample[:256]
        scores = asked @ sample.T
        scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
        best = np.argsort(-scores, axis=1)[:, :max(1, min(neighbours, len(sample) - 1))]
        there, here = self.places(sample), self.places(asked, query=True)
        for width in (*(0.01 * 2 ** (i / 2) for i in range(13)), 0.75, 0.85):
            low = [np.clip(p - width / 2, 0, 1 - width)[:, None] for p in here]
            found = np.any([(t[best] >= x) & (t[best] <= x + width) for t, x in zip(there, low)], axis=0)
            if found.mean() >= TARGET_RECALL:
                return width
        return 1.0


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _block_rows(curves: Curves, blocks: int, query: bool):
    """A function that copies each vector to its block of every curve, or a query to all blocks of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for curve, places in enumerate(curves.places(_matrix(batch.column("vector")), query)):
                if query:
                    low, high = curves.windows(places, blocks)
                else:
                    low = high = np.minimum((places * blocks).astype(int), blocks - 1)
                rows = np.repeat(np.arange(batch.num_rows), high - low + 1)
                block = np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high)])
                for at in range(0, len(rows), 8192):
                    part, own = rows[at:at + 8192], batch.take(pa.array(rows[at:at + 8192]))
                    yield pa.record_batch([
                        pa.array((curve * blocks + block[at:at + 8192]).astype(np.int64)), pa.array([query] * len(part)),
                        own.column("id"), own.column("vector")], ["block", "query", "id", "vector"])
    return run


def _best_in_block(count: int):
    """Scores queries against the vectors of their block; a block's vectors come before its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, parts, vectors = None, [], [], None
        for whole in batches:
            keys = whole.column("block").to_numpy() * 2 + whole.column("query").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                batch, asked = whole.slice(low, high - low), keys[low] % 2
                own, matrix = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
                if block != keys[low] // 2:
                    block, ids, parts, vectors = keys[low] // 2, [], [], None
                if not asked:
                    ids.append(own)
                    parts.append(matrix)
                    continue
                if not parts:
                    continue
                if vectors is None:
                    vectors, names = np.concatenate(parts), np.concatenate(ids)
                for at in range(0, len(own), 256):
                    found = [_best(q, i, s, vectors, names, count) for q, i, s in zip(
                        matrix[at:at + 256], own[at:at + 256], matrix[at:at + 256] @ vectors.T)]
                    yield pa.record_batch([
                        pa.array(np.repeat(own[at:at + 256], [len(x[0]) for x in found])),
                        pa.array(np.concatenate([x[0] for x in found])), pa.array(np.concatenate([x[1] for x in found]))],
                        ["query_id", "vec_id", "score"])
    return run


def _best(query: np.ndarray, own: int, scores: np.ndarray, vectors: np.ndarray, names: np.ndarray,
          count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best vectors but the query's own, scored anew so that equal vectors score the same."""
    if len(scores) > count + 1:
        edge = np.partition(scores, -count - 1)[-count - 1]
        at = np.flatnonzero(scores >= edge - 1e-9 * max(1.0, abs(edge)))
    else:
        at = np.arange(len(scores))
    at = at[names[at] != own]
    exact = (vectors[at] * query).sum(1)
    order = np.lexsort((names[at], -exact))[:count]
    return names[at][order], exact[order]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest of ``vectors`` found for each of ``queries``.

    Both have columns vec_id and embedding. Nearness is the largest inner product in double precision, ties go to
    the smaller vec_id, and a query never finds its own vec_id. Vectors that are null, zero, of another
    length than most, or hold null or non-finite components take no part, nor do rows without vec_id. Repeated rows
    count once. Other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(df["vec_id"].cast("long").alias("id"), df["embedding"].cast("array<double>").alias("vector"))
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~bad
                          & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id"])

    result = "query_id long, rank int, vec_id long, score double"
    rows = kept_result(usable(vectors))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == size["size"])
    sample = np.array([x.vector for x in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()])
    longest = rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    curves, blocks = Curves(sample, longest, count), math.ceil(size["count"] / BLOCK_ROWS)
    # of equal vectors only the smallest ids can be among the nearest
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = rows.withColumn("copy", copy).where(F.col("copy") <= count + 1).select("id", "vector")
    layout = "block long, query boolean, id long, vector array<double>"
    asked = usable(queries).where(F.size("vector") == size["size"])
    dealt = first.mapInArrow(_block_rows(curves, blocks, False), layout).union(
        asked.mapInArrow(_block_rows(curves, blocks, True), layout))
    found = dealt.repartition("block").sortWithinPartitions("block", "query").mapInArrow(
        _best_in_block(count), "query_id long, vec_id long, score double").distinct()
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, count: int = 20, every: int = 20) -> DataFrame:
    """The nearest of all ``embeddings`` for each one whose vec_id is divisible by ``every``."""
    vectors = read_corpus(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0), count)

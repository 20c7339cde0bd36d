"""Centroid clustering of integer vectors (Lloyd's algorithm), exact in every round, that skips most distances.

Each vector keeps its distances to all centroids from the round in which they were last computed. Later rounds loosen them by
how far each centroid stands from where it stood in that round. This displacement as a whole is never longer than the sum of its steps
from round to round, so the bounds stay tighter than summed drifts; the history of centroids (rounds times clusters) is
all it takes. A vector whose own centroid is surely still the nearest is left alone, and all others are computed anew.

Vectors stay where they are: a round is one pass without a shuffle, and only vectors that changed sides are summed. The state of a
round lies on the executors' disks; a lost executor's part is computed again from its part of the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.frames import kept_result, read_corpus
from crashlens.llm.integer_vectors import integer_vectors, matrix

STATE = "id long, vector array<long>, before int, cluster int, seen int, gaps array<double>"
#: Bounds are floating-point numbers; one that holds by less than this share is computed anew.
MARGIN = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to each centroid."""
    return (vectors ** 2).sum(1)[:, None] + (centroids ** 2).sum(1) - 2 * (vectors @ centroids.T)


def settled(gaps: np.ndarray, seen: np.ndarray, cluster: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Which vectors surely stay in their cluster, given their distances in the round ``seen`` and all centroids since."""
    moved = np.sqrt(((history[-1] - history).astype(np.float64) ** 2).sum(2))[seen]
    rows = np.arange(len(gaps))
    least = gaps - moved
    least[rows, cluster] = np.inf
    return (gaps + moved)[rows, cluster] * (1 + MARGIN) + MARGIN < least.min(1) * (1 - MARGIN)


def _assign(history: np.ndarray):
    """A function that gives each vector its nearest centroid of the last round of ``history``; ties go to the smaller number."""
    now = len(history) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("vector"), history.shape[2])
            if now:
                cluster, seen = batch.column("cluster").to_numpy().copy(), batch.column("seen").to_numpy().copy()
                gaps = batch.column("gaps").flatten().to_numpy().reshape(len(cluster), -1).copy()
                before, left = cluster.copy(), np.flatnonzero(~settled(gaps, seen, cluster, history))
            else:
                cluster, seen = np.full((2, batch.num_rows), -1, np.int32)
                gaps, before, left = np.zeros((len(cluster), history.shape[1])), cluster.copy(), np.arange(len(cluster))
            squared = squared_distances(vectors[left], history[-1])
            cluster[left], seen[left], gaps[left] = squared.argmin(1), now, np.sqrt(squared)
            ends = pa.array(np.arange(0, gaps.size + 1, gaps.shape[1]), pa.int32())
            yield pa.record_batch([batch.column("id"), batch.column("vector"), pa.array(before), pa.array(cluster), pa.array(seen),
                                   pa.ListArray.from_arrays(ends, pa.array(gaps.ravel()))],
                                  ["id", "vector", "before", "cluster", "seen", "gaps"])
    return run


def _own_distance(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = centroids[batch.column("cluster").to_numpy()]
            gap = ((matrix(batch.column("vector"), centroids.shape[1]) - own) ** 2).sum(1)
            yield pa.record_batch([batch.column("id"), batch.column("cluster"), pa.array(gap)], ["vec_id", "cluster", "distance"])
    return run


def _change_of_sums(state: DataFrame) -> list:
    """(side, at, count, total): what each cluster's count and each of its sums gained or lost by vectors that changed sides."""
    sides = F.explode(F.array(F.struct(F.col("cluster").alias("side"), F.lit(1).alias("sign")),
                              F.struct(F.col("before").alias("side"), F.lit(-1).alias("sign")))).alias("s")
    moved = state.where("before <> cluster").select("vector", sides).where("s.side >= 0")
    return moved.select("s.side", "s.sign", F.posexplode("vector").alias("at", "x")).groupBy("side", "at").agg(
        F.sum("sign").alias("count"), F.sum(F.col("sign") * F.col("x")).alias("total")).collect()


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 0) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of each of ``vectors`` (id, vector) after ``rounds`` rounds, and the final centroids.

    All vectors have the same length. The first centroids are the vectors with the smallest digests of ``seed:id``. In each
    round, every vector joins its nearest centroid and every centroid moves to the mean of its vectors, rounded down;
    a centroid without vectors stays. ``distance`` is squared. Repeated rows count as often as they occur. Fewer vectors than
    ``clusters`` give as many clusters as vectors, and none an empty result.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [r.vector for r in vectors.orderBy(order, "vector").limit(clusters).collect()]
    if not first:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, 0), np.int64)
    history = np.array([first], np.int64)
    counts, sums = [0] * len(first), [[0] * history.shape[2] for _ in first]
    state = vectors
    for _ in range(rounds):
        state, last = state.mapInArrow(_assign(history), STATE).persist(StorageLevel.DISK_ONLY), state
        for change in _change_of_sums(state):  # at most one row for each component of each centroid
            sums[change.side][change.at] += change.total
            counts[change.side] += change["count"] if change.at == 0 else 0
        if last is not vectors:
            last.unpersist()
        moved = [[x // n for x in total] if n else old.tolist() for total, n, old in zip(sums, counts, history[-1])]
        history = np.concatenate([history, np.array([moved], np.int64)])
    found = kept_result(state.mapInArrow(_assign(history), STATE).mapInArrow(
        _own_distance(history[-1]), "vec_id long, cluster int, distance long"))
    if rounds:
        state.unpersist()
    return found, history[-1]


def clustered_embeddings(spark: SparkSession, folder: str, clusters: int = 8, rounds: int = 10, size: int = 64,
                         scale: int = 1024, seed: int = 3) -> DataFrame:
    """The cluster of each of ``embeddings`` with ``size`` components, with the spread of its cluster and of all."""
    found, centroids = cluster_vectors(integer_vectors(read_corpus(spark, folder, "embeddings"), scale, size), clusters, rounds, seed)
    spread = {r.cluster: r.spread for r in found.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    table = spark.createDataFrame(
        [(i, spread.get(i, 0), sum(spread.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(table), "cluster").select(  # one row for each of a few clusters
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))

"""Exact search for the largest inner products, by cover trees over queries and vectors together.

The top of the tree is spread over Spark: vectors and queries go to the nearest of a few pivots, and the vectors of a pivot
form blocks of bounded size with a covering radius. Each query first searches one block of its own pivot. The worst
kth score found in a group of queries then rules out whole blocks: no product between a group (centre q, radius s)
and a block (centre p, radius r) passes <q, p> + s|p| + r|q| + sr. What is left is joined by block.

Inside a block, a cover tree of its vectors and one of each batch of queries are walked down together under the same bound.
Vectors without any structure leave little to rule out; the search then costs as much as comparing each query with
all vectors, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.frames import read_corpus, stored
from crashlens.llm.integer_vectors import integer_vectors, matrix

#: Vectors that pivots are chosen from, and pivots at most.
SAMPLE, PIVOTS = 4096, 1024
#: Vectors and queries in a block's trees at most; long vectors make smaller blocks.
BLOCK_ROWS, BATCH_ROWS, BLOCK_CELLS = 2048, 512, 2**23
#: Distances are computed in floating point; radii grow by this share of the vectors' length to stay bounds.
ROUNDING = 1e-7


class Level(NamedTuple):
    """The nodes of one level of a tree: centres, covering radii, parents, and the node that each vector belongs to."""

    centre: np.ndarray
    radius: np.ndarray
    parent: np.ndarray
    owner: np.ndarray


def _finer_net(gaps: np.ndarray, net: np.ndarray) -> np.ndarray:
    """``net`` with as many more centres, farthest first, as halve its covering radius; all vectors if over half would be."""
    nearest, chosen = gaps[net].min(0), list(net)
    reach = nearest.max() / 2
    while nearest.max() > reach and 2 * len(chosen) <= len(gaps):
        chosen.append(nearest.argmax())
        nearest = np.minimum(nearest, gaps[chosen[-1]])
    return np.arange(len(gaps)) if reach == 0 or 2 * len(chosen) > len(gaps) else np.array(chosen)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


class CoverTree:
    """Nested nets of a bounded number of vectors, from one centre down to every vector."""

    def __init__(self, vectors: np.ndarray):
        self.exact, self.vectors = vectors, vectors.astype(np.float64)
        self.length = np.sqrt((self.vectors ** 2).sum(1))
        gaps, nets = distances(self.vectors, self.vectors), [np.zeros(1, int)]
        while len(nets[-1]) < len(vectors):
            nets.append(_finer_net(gaps, nets[-1]))
        self.levels, owner = [], np.arange(len(vectors))
        if len(nets) == 1:
            nets.insert(0, nets[0])
        for above, net in zip([nets[0], *nets[:-1]][::-1], nets[::-1]):
            radius = np.zeros(len(net))
            np.maximum.at(radius, owner, gaps[net[owner], np.arange(len(vectors))])
            parent = gaps[np.ix_(above, net)].argmin(0)
            self.levels.insert(0, Level(net, np.where(radius > 0, radius + ROUNDING * self.length.max(), 0), parent, owner))
            owner = parent[owner]

    def level(self, depth: int) -> Level:
        """The nodes at ``depth``; below the last level its nodes stay as they are."""
        if depth < len(self.levels):
            return self.levels[depth]
        last = self.levels[-1]
        return last._replace(parent=np.arange(len(last.centre)))


def within_reach(asked: CoverTree, data: CoverTree, floors: np.ndarray, count: int) -> np.ndarray:
    """Which vectors may be among each query's ``count`` best; ``floors`` are scores that each query reaches already."""
    alive, worst = np.ones((1, 1), bool), np.full(1, -np.inf)
    for depth in range(max(len(asked.levels), len(data.levels))):
        q, p = asked.level(depth), data.level(depth)
        alive = alive[q.parent][:, p.parent]
        floor = np.full(len(q.centre), np.inf)
        np.minimum.at(floor, q.owner, floors)
        worst = np.maximum(worst[q.parent], floor)
        left = np.flatnonzero(alive.any(0))
        seen, radius, length = alive[:, left], p.radius[left], data.length[p.centre[left]]
        scores = asked.vectors[q.centre] @ data.vectors[p.centre[left]].T
        spread = q.radius[:, None] * length
        if len(left) >= count:
            sure = np.where(seen, scores - spread, -np.inf)
            worst = np.maximum(worst, np.partition(sure, -count, axis=1)[:, -count])
        most = scores + spread + (asked.length[q.centre] + q.radius)[:, None] * radius
        alive[:, left] = seen & (most >= (worst - 1e-12 * np.abs(worst))[:, None])
    return alive


def _pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` vectors of the sample, each the farthest from those before."""
    chosen = [0]
    nearest = distances(sample, sample[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def _nearest_pivot(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gaps = distances(matrix(batch.column("vector"), pivots.shape[1]).astype(np.float64), pivots)
                yield pa.record_batch([*batch.columns, pa.array(gaps.argmin(1)), pa.array(gaps.min(1))],
                                      ["id", "vector", "pivot", "gap"])
    return run


def _open_pairs(pivots: np.ndarray, groups: list) -> object:
    """A function that lists for each block the groups of queries that may find something there."""
    own = np.array([g.pivot for g in groups])
    reach, worst = np.array([g.reach for g in groups]), np.array([g.worst for g in groups])
    lengths = np.sqrt((pivots ** 2).sum(1))
    slack = ROUNDING * lengths.max()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("pivot").to_numpy()
            r, s = batch.column("reach").to_numpy()[:, None] + slack, reach + slack
            most = pivots[at] @ pivots[own].T + s * lengths[at][:, None] + r * lengths[own] + r * s
            block, group = np.nonzero(most >= worst - 1e-12 * np.abs(worst))
            yield pa.record_batch([batch.column("block").take(pa.array(block)), pa.array(own[group])], ["block", "pivot"])
    return run


def _best_of_blocks(count: int, width: int, rows: int):
    """Searches each block; its vectors come before its queries, which are read in batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, tree, names = None, [], None, None
        for whole in batches:
            keys = whole.column("block").to_numpy() * 2 + whole.column("query").to_numpy(zero_copy_only=False)
            cuts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]]))
            for low, high in zip(cuts, cuts[1:]):
                if block != keys[low] // 2:
                    block, parts, tree = keys[low] // 2, [], None
                if keys[low] % 2 == 0:
                    parts.append(whole.slice(low, high - low))
                    continue
                if not parts:
                    continue
                if tree is None:
                    tree = CoverTree(np.concatenate([matrix(x.column("vector"), width) for x in parts]))
                    names = np.concatenate([x.column("id").to_numpy() for x in parts])
                for at in range(low, high, rows):
                    batch = whole.slice(at, min(rows, high - at))
                    yield _best(batch, CoverTree(matrix(batch.column("vector"), width)), tree, names, count)
    return run


def _best(batch: pa.RecordBatch, asked: CoverTree, tree: CoverTree, names: np.ndarray, count: int) -> pa.RecordBatch:
    found = []
    for query, alive in zip(asked.exact, within_reach(asked, tree, batch.column("floor").to_numpy(), count)):
        at = np.flatnonzero(alive)
        scores = (tree.exact[at] * query).sum(1)
        best = np.lexsort((names[at], -scores))[:count]
        found.append((names[at][best], scores[best]))
    return pa.record_batch([
        pa.array(np.repeat(batch.column("id").to_numpy(), [len(x[0]) for x in found])),
        pa.array(np.concatenate([x[0] for x in found])), pa.array(np.concatenate([x[1] for x in found]))],
        ["query", "vec_id", "score"])


def best_products(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` largest inner products of each of ``queries`` with ``vectors``.

    Both are (id long, vector array<long>), as ``integer_vectors`` gives them. Ties go to the smaller id, a query never finds
    its own id, and fewer vectors give fewer rows. Repeated rows count once; of an id with several vectors, the
    smallest vector counts. A vector shorter than another counts as ending in zeros.
    """
    spark, found_columns = vectors.sparkSession, "query long, vec_id long, score long"
    once = lambda df: df.groupBy("id").agg(F.min("vector").alias("vector"))
    # of equal vectors only the smallest ids can be among the best; one more makes up for a query's own
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = stored(once(vectors).withColumn("copy", copy).where(F.col("copy") <= count + 1).drop("copy"), "vectors")
    total, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    block_rows = max(1, min(BLOCK_ROWS, BLOCK_CELLS // width))
    sample = rows.orderBy(F.xxhash64("id")).limit(min(SAMPLE, max(1, BLOCK_CELLS // width))).toArrow()
    pivots = _pivots(matrix(sample.column("vector").combine_chunks(), width).astype(np.float64),
                     min(PIVOTS, math.ceil(total / block_rows)))
    near = lambda df: df.mapInArrow(_nearest_pivot(pivots), "id long, vector array<long>, pivot long, gap double")

    placed = stored(near(rows), "placed-vectors")
    parts = [1] * len(pivots)
    for pivot, n in placed.groupBy("pivot").count().collect():  # at most PIVOTS rows
        parts[pivot] = math.ceil(n / block_rows)
    block = F.col("pivot") * 2**32 + F.pmod(F.xxhash64("id"), F.get(F.lit(parts), F.col("pivot").cast("int")))
    placed = placed.withColumn("block", block)
    asked = once(queries)
    searched = stored(near(asked.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")), "placed-queries")

    def search(visits: DataFrame) -> DataFrame:
        data = placed.select("block", F.lit(False).alias("query"), "pivot", "id", "vector", F.lit(0.0).alias("floor"))
        dealt = data.union(visits.select("block", F.lit(True), "pivot", "id", "vector", "floor"))
        return dealt.repartition("block").sortWithinPartitions("block", "query", "pivot").mapInArrow(
            _best_of_blocks(count + 1, width, min(BATCH_ROWS, block_rows)), found_columns)

    none = F.lit(float("-inf"))
    home = searched.withColumn("block", block)
    first = stored(search(home.withColumn("floor", none)), "first-found")
    floors = first.groupBy(F.col("query").alias("id")).agg(
        F.when(F.count("*") > count, F.min("score").cast("double")).otherwise(none).alias("floor"))
    home = stored(home.join(floors, "id", "left").fillna(float("-inf"), ["floor"]), "first-floors")
    groups = home.groupBy("pivot").agg(F.max("gap").alias("reach"), F.min("floor").alias("worst")).collect()
    blocks = placed.groupBy("block", "pivot").agg(F.max("gap").alias("reach"))
    left = blocks.mapInArrow(_open_pairs(pivots, groups), "block long, pivot long")
    visits = left.join(home.withColumnRenamed("block", "home"), "pivot").where("block <> home")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = first.union(search(visits)).withColumn("place", place).where(F.col("place") <= count + 1)
    best = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    answers = searched.join(best, searched["id"] == best["query"]).select("vector", "best")
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("id")), 1, count)
    return asked.join(answers, "vector").select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")


def best_embedding_products(spark: SparkSession, folder: str, count: int = 10, every: int = 100, scale: int = 1024) -> DataFrame:
    """The best matches among all ``embeddings`` for each one whose vec_id is divisible by ``every``."""
    vectors = integer_vectors(read_corpus(spark, folder, "embeddings"), scale)
    return best_products(vectors, vectors.where(F.col("id") % every == 0), count)

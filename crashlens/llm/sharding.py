"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns several points on a ring of hash values, and a key belongs to the next point clockwise. A shard
accepts rows up to its bound; rows beyond it go on clockwise to the next shard with room. How many rows each arc
sends where follows from the number of rows per arc alone, so the driver sees counts per arc, never rows. Rows are
sorted by their place on the ring, which gives each its rank within the arc, also when one key has most of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from crashlens.llm.frames import kept_result, read_corpus, unused_name

VIRTUAL_NODES = 100


class Ring:
    """Points of ``shards`` shards in clockwise order; arc i ends at point i and belongs to owners[i]."""

    def __init__(self, shards: int, virtual_nodes: int = VIRTUAL_NODES):
        points = sorted((xxhash.xxh64_intdigest(f"{shard}/{node}") - 2**63, shard)
                        for shard in range(shards) for node in range(virtual_nodes))
        self.shards = shards
        self.points = np.array([p for p, _ in points], np.int64)
        self.owners = [shard for _, shard in points]

    def arcs(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.points, places) % len(self.points)

    def clockwise(self, arc: int) -> list[int]:
        """All shards in the order in which a key of ``arc`` meets them."""
        return list(dict.fromkeys(self.owners[arc:] + self.owners[:arc]))


def load_bounds(rows: int, shards: int, slack: float) -> list[int]:
    """The most rows of each shard; without slack the bounds add up to the rows and differ by one at most."""
    if slack:
        return [math.ceil(rows / shards * (1 + slack))] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def spread_arcs(ring: Ring, counts: dict[int, int], bounds: list[int]) -> dict[int, list[tuple[int, int]]]:
    """For each arc the (shard, rows) that its rows go to, in their order on the ring.

    Rows at home are served before rows that have come one shard further, and so on.
    """
    room, left = list(bounds), dict(sorted(counts.items()))
    routes = {arc: ring.clockwise(arc) for arc in left}
    out: dict[int, list[tuple[int, int]]] = {arc: [] for arc in left}
    for hop in range(ring.shards):
        for arc in left:
            shard = routes[arc][hop]
            if taken := min(left[arc], room[shard]):
                out[arc].append((shard, taken))
                left[arc] -= taken
                room[shard] -= taken
    return out


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0,
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with the columns shard (from 0) and slot (gapless from 0 within each shard).

    No shard gets more than (1 + slack) times its even share; without slack the counts are at most one apart.
    With slack, few rows move when rows or shards are added. A null key has a place on the ring like any other,
    repeated rows are placed one by one, and columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    place, order, number = (unused_name(rows, x) for x in ("ring_place", "tie_order", "row_number"))
    ring = Ring(shards, virtual_nodes)
    placed = kept_result(
        rows.withColumn(place, F.xxhash64(key)).withColumn(order, F.monotonically_increasing_id())
        .repartitionByRange(place, order).sortWithinPartitions(place, order)
        .withColumn(number, F.monotonically_increasing_id()))

    @F.arrow_udf(IntegerType())
    def arc(places: pa.Array) -> pa.Array:
        return pa.array(ring.arcs(places.to_numpy()).astype(np.int32))

    # one row per partition and arc that meet; ring order gives about partitions + arcs of them
    runs = placed.groupBy(F.shiftright(number, 33).alias("part"), arc(place).alias("arc"),
                          (F.col(place) > int(ring.points[-1])).alias("wrapped")).agg(
        F.min(number).alias("start"), F.count("*").alias("n")).orderBy("start").collect()
    counts: dict[int, int] = {}
    for run in runs:
        counts[run.arc] = counts.get(run.arc, 0) + run.n
    open_parts = {arc: [list(x) for x in parts] for arc, parts in spread_arcs(
        ring, counts, load_bounds(sum(counts.values()), shards, slack)).items()}
    filled, starts, where, slots = [0] * shards, [], [], []
    for run in runs:
        at, left = run.start, run.n
        while left:
            part = open_parts[run.arc][0]
            taken = min(left, part[1])
            starts.append(at)
            where.append(part[0])
            slots.append(filled[part[0]])
            filled[part[0]] += taken
            part[1] -= taken
            at, left = at + taken, left - taken
            if not part[1]:
                open_parts[run.arc].pop(0)
    first, shard, slot = (np.array(x, np.int64) for x in (starts, where, slots))

    @F.arrow_udf("shard int, slot long")
    def assigned(numbers: pa.Array) -> pa.Array:
        values = numbers.to_numpy()
        at = np.searchsorted(first, values, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(shard[at].astype(np.int32)), pa.array(slot[at] + values - first[at])], ["shard", "slot"])

    target = unused_name(placed, "target")
    return placed.withColumn(target, assigned(number)).select(*rows.columns, f"{target}.shard", f"{target}.slot")


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard, with its size in bytes and a checksum of its text; shard counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = read_corpus(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Exact nearest neighbour on the sphere without comparing every pair.

Candidates are placed on a latitude/longitude grid. A target first meets the
candidates of its own cell and the eight around it. Every candidate outside that
3x3 block lies at least one cell width away in latitude or longitude, which puts
a lower bound on its distance; when the best candidate inside is closer than the
bound, it is the exact nearest one. Targets not settled that way move to a grid
with cells twice as wide, and so on; at the last level the block spans the whole
globe, so every remaining target is settled exactly. Each level joins targets to
candidates on cell ids (an equi-join), and a dense area costs only its
neighbourhood, never the full cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.geo import haversine_km, meridian_gap_km, parallel_gap_km

# Finest grid: 2**11 cells around the equator (about 20 km wide); each level doubles it.
FINEST_LEVEL = 11


def _cells(lat, lon, size: float, n_lon: int):
    row = F.floor((lat + F.lit(90.0)) / F.lit(size)).cast("int")
    col = F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(size)).cast("int"), F.lit(n_lon))
    return row, col


def nearest(targets: DataFrame, candidates: DataFrame, target_id: str, candidate_id: str,
            finest_level: int = FINEST_LEVEL) -> DataFrame:
    """For each target row ``(target_id, latitude, longitude)``, its nearest candidate.

    Returns ``target_id, candidate_id, distance_km`` for targets that have any
    candidate; ties go to the smaller candidate id.
    """
    settled = []
    open_targets = targets.select(target_id, "latitude", "longitude")
    cands = candidates.select(F.col(candidate_id).alias("_cid"),
                              F.col("latitude").alias("_clat"), F.col("longitude").alias("_clon"))
    for level in range(finest_level, 0, -1):
        size = 360.0 / (2 ** level)
        n_lon = 2 ** level
        last = level == 1
        t_row, t_col = _cells(F.col("latitude"), F.col("longitude"), size, n_lon)
        block = F.array_distinct(F.array(*[
            F.struct((t_row + F.lit(dr)).alias("_row"),
                     F.pmod(t_col + F.lit(dc), F.lit(n_lon)).alias("_col"))
            for dr in (-1, 0, 1) for dc in (-1, 0, 1)]))
        probes = open_targets.select("*", F.inline(block))
        c_row, c_col = _cells(F.col("_clat"), F.col("_clon"), size, n_lon)
        placed = cands.select("*", c_row.alias("_row"), c_col.alias("_col"))
        dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_clat"), F.col("_clon"))
        best = (probes.join(placed, ["_row", "_col"])
                .groupBy(target_id, "latitude", "longitude")
                .agg(F.min(F.struct(dist.alias("d"), F.col("_cid").alias("c"))).alias("b")))
        if last:
            done = best
        else:
            bound = F.least(F.lit(parallel_gap_km(size)), meridian_gap_km(F.col("latitude"), size))
            done = best.where(F.col("b.d") < bound)
        settled.append(done.select(target_id, F.col("b.c").alias(candidate_id),
                                   F.col("b.d").alias("distance_km")))
        if last:
            break
        # Cut the lineage so each level starts from the targets still open.
        open_targets = open_targets.join(done.select(target_id), target_id, "left_anti").checkpoint()
        if open_targets.isEmpty():
            break
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


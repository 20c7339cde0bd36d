"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each row that it belongs to it.

Rows become leaves: the digest of their fields. The leaves of each group, in key order, are reduced in pairs to a subroot,
and the subroots of all groups to the root. Leaves are dealt into superblocks of 4096 neighbours. A first pass sends up one node
for each superblock; those nodes are reduced the same way, as often as it takes. On the way back every superblock meets the
outer nodes that its leaves need (``cogroup``), and one task finishes its proofs and folds them to the root. No
group is ever held whole, and texts are hashed where they are read: only digests are shuffled.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.frames import stored

#: Levels of the tree that a superblock spans.
LEVELS = 12
NODES = "tree string, place long, size long, leaf string"
PROOFS = "tree string, place long, key string, leaf string, top string, path array<string>, folded string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: list[Column]) -> Column:
    """The digest of fields in order: ``-`` for null, else UTF-8 byte count, colon and value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place (from 0) within their tree and the tree's size, in the order of ``order``.

    Rows are sorted by range over all tasks. Only the row count of each tree in each task is gathered by tree.
    """
    at = F.monotonically_increasing_id()
    sorted_rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", at), "leaves")
    part = F.shiftright("at", 33).alias("part")
    counts = sorted_rows.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return sorted_rows.withColumn("part", part).join(starts, ["tree", "part"]).withColumn(
        "place", F.col("at") - F.col("first") + F.col("start")).drop("at", "part", "first", "start")


def _height(size: int) -> int:
    """Levels above the leaves of a tree: pairs are merged until one node is left."""
    return (int(size) - 1).bit_length()


def _reduced(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level, from ``nodes`` up; a last node without a partner is hashed alone."""
    out = [nodes]
    for _ in range(levels):
        below = out[-1]
        out.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return out


def _superblock_node(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    first = rows.iloc[0]
    top = _reduced(list(rows.leaf), min(LEVELS, _height(first["size"])))[-1][0]
    return pd.DataFrame([(first.tree, first.place >> LEVELS, -(-first["size"] >> LEVELS), top)], columns=["tree", "place", "size", "leaf"])


def _path(levels: list[list[str]], at: int) -> list[str]:
    """The partner of node ``at`` on each level below the last: ``<`` and its digest if it stands before, ``>`` if after."""
    out = []
    for nodes in levels[:-1]:
        out.append("<" + nodes[at - 1] if at & 1 else ">" + nodes[at + 1] if at + 1 < len(nodes) else "")
        at >>= 1
    return out


def climb(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in path:
        leaf = digest(step[1:], leaf) if step[:1] == "<" else digest(leaf, step[1:])
    return leaf


def _proved(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The leaves of one superblock with their whole proofs, and what the leaves received fold to."""
    leaves = leaves.sort_values("place")
    levels = _reduced(list(leaves.leaf), min(LEVELS, _height(leaves["size"].iloc[0])))
    paths = [_path(levels, i) + list(outer.path[0]) for i in range(len(leaves))]
    folded = [climb(received or leaf, path) for leaf, received, path in zip(leaves.leaf, leaves.received, paths)]
    return leaves[["tree", "place", "key", "leaf"]].assign(top=outer.top[0], path=paths, folded=folded)


def _superblocks(nodes: DataFrame) -> DataFrame:
    """One node for each superblock of ``nodes``, numbered like them."""
    groups = nodes.select("tree", "place", "size", "leaf").groupBy("tree", F.shiftright("place", LEVELS).alias("block"))
    return stored(groups.applyInPandas(_superblock_node, NODES), "superblocks")


def _finished(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """PROOFS of ``nodes``, given top and path of each of their superblocks."""
    return nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("block")).cogroup(
        outer.select("tree", "place", "top", "path").groupBy("tree", "place")).applyInPandas(_proved, PROOFS)


def _outer_paths(blocks: DataFrame) -> DataFrame:
    """Top and path within their trees of superblock nodes, which form superblocks again while a tree has several."""
    if blocks.where("size > 1").isEmpty():
        return blocks.select("tree", "place", F.col("leaf").alias("top"), F.array().cast("array<string>").alias("path"))
    nodes = blocks.withColumn("key", F.lit(None).cast("string")).withColumn("received", F.lit(None).cast("string"))
    return stored(_finished(nodes, _outer_paths(_superblocks(blocks))), "outer-paths")


def dataset_manifest(rows: DataFrame, key: str, group: str, fields: list[str], received: dict[str, str] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, path, folded_root, verified) for each of ``rows``.

    A leaf is the digest of ``fields``. ``path`` is the leaf's proof: its partners from the leaf up to the root, as ``climb`` reads
    them. ``received`` names, for some of the fields, columns with the values to verify: ``folded_root`` is the root that they
    lead to, and ``verified`` tells whether that is the true root.

    Leaves stand in the order of ``key``, null first, repeated keys in the order of their digests; repeated rows are leaves of
    their own. Rows without a group form one, which comes first. No rows give no rows. Other columns are ignored.
    """
    changed = leaf_digest([rows[(received or {}).get(name, name)] for name in fields])
    leaves = rows.select(rows[key].alias("key"), F.coalesce(F.concat(F.lit("="), rows[group].cast("string")), F.lit("")).alias("tree"),
                         leaf_digest([rows[name] for name in fields]).alias("leaf"), changed.alias("received"))
    leaves = leaves.withColumn("received", F.when(F.col("received") != F.col("leaf"), F.col("received")))
    leaves = stored(_numbered(leaves, ["key", "leaf", "received"]).withColumn("key", F.col("key").cast("string")), "numbered-leaves")
    outer = _outer_paths(_superblocks(leaves))

    subroots = outer.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("leaf"),
                                               F.lit(None).cast("string").alias("received"))
    subroots = _numbered(subroots, ["key"])
    groups = _finished(subroots, _outer_paths(_superblocks(subroots))).select(
        F.col("key").alias("tree"), F.col("leaf").alias("subroot"), F.col("path").alias("rest"), F.col("top").alias("root"))
    groups = stored(groups, "subroots")

    whole = outer.join(groups, "tree").select("tree", "place", F.col("root").alias("top"), F.concat("path", "rest").alias("path"))
    return _finished(leaves, whole).join(groups.select("tree", "subroot"), "tree").select(
        F.col("key").cast(rows.schema[key].dataType).alias(key), "leaf", "subroot", F.col("top").alias("root"), "path",
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("top")).alias("verified"))


def proof_digest(path: Column) -> Column:
    """One digest for a whole proof: that of its partners' digests in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.substring(step, 2, 64)), ""), 256)

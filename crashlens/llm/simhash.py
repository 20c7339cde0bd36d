"""SimHash near-duplicate groups through a self-join of the binary trie of fingerprints.

Fingerprints that differ in at most three bits have a rotation by whole 16-bit blocks in which
the differences so far never exceed 0, 1, 2 and 3 after one, two, three and four blocks. The trie
is therefore kept in four rotations. Its subtrees below the first 16 bits are dealt out to
tasks, and each task walks pairs of nodes downwards together, adds up their differing bits and drops
a pair that exceeds the allowance of its depth. Subtrees too large for one task are dealt out again by
their next bits. Equal fingerprints are one leaf, and a task returns a spanning forest of the
links it found, so large groups of copies stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import smallest_reachable
from crashlens.llm.frames import in_parts, kept_result, read_corpus

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
#: Largest subtree that one task joins at once. Below the last split a subtree has at most 2^11 leaves.
SUBTREE_LEAVES = 2048
#: Leaves that a task holds in memory together.
LEAVES_AT_ONCE = 1 << 16
#: Bit ranges by which subtrees are dealt out further, with the number of bits that may differ there.
SPLITS = ((16, 32, 1), (32, 40, 2), (40, 48, 2), (48, 56, 3), (56, 64, 3))


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: each bit is the majority over the hashes of its word shingles."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b - 1], HASH_SEED)
                       for a, b in zip([0, *ends], ends[shingle_words - 1:] or ends[-1:])], "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for every row of ``docs``; bits is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            bits = np.array([simhash(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, bits long")


def _allowed(depth: int) -> int:
    """Bits that may differ within the first ``depth`` bits of a rotation."""
    return (depth - 1) // 16 if depth else 0


def _close_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of sorted ``values`` at most MAX_BITS apart, walking node pairs from the given subtrees down."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    pairs = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
    for depth in range(65):
        la, ha, lb, hb, _ = pairs
        size = (ha - la) * (hb - lb)
        small = (size <= 64) | (depth == 64)
        if small.any():
            la, lb, wide, size = la[small], lb[small], (hb - lb)[small], size[small]
            which = np.repeat(np.arange(len(size)), size)
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            i, j = la[which] + at // wide[which], lb[which] + at % wide[which]
            near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= MAX_BITS)
            found.append((i[near], j[near]))
            pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            break
        la, ha, lb, hb, differ = pairs
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int64)])
        ma, mb = ha - (ones[ha] - ones[la]), hb - (ones[hb] - ones[lb])
        apart, mirrored = differ + 1, la == lb
        pairs = np.concatenate([
            np.stack([la, ma, lb, mb, differ]), np.stack([ma, ha, mb, hb, differ]), np.stack([la, ma, mb, hb, apart]),
            np.stack([ma, ha, lb, mb, apart])[:, ~mirrored]], axis=1)
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= _allowed(depth + 1))]
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the first item that the links (a, b) connect it to."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        ra, rb = root[a], root[b]
        low = np.minimum(ra, rb)
        np.minimum.at(root, ra, low)
        np.minimum.at(root, rb, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _join_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links of each subtree; rows (cell, value, node) come sorted by cell."""

    def links(cell: np.ndarray, value: np.ndarray, node: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((value, cell))
        cell, value, node = cell[order], value[order], node[order]
        cuts = np.flatnonzero(np.diff(cell)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(cell)]])
        many = ends - starts > 1
        # subtrees of a group share a pair budget, so the frontier of node pairs stays small
        budget = np.cumsum((ends - starts)[many].astype(np.int64) ** 2) // (4 * SUBTREE_LEAVES ** 2)
        for group in np.unique(budget):
            own = budget == group
            lo, hi = starts[many][own], ends[many][own]
            a, b = _close_pairs(value[lo[0]:hi[-1]], lo - lo[0], hi - lo[0])
            root = _roots(hi[-1] - lo[0], a, b)
            linked = np.flatnonzero(root != np.arange(len(root)))
            if len(linked):
                yield pa.record_batch([pa.array(node[lo[0] + linked]), pa.array(node[lo[0] + root[linked]])], ["a", "b"])

    held = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)]
    for batch in batches:
        new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        held = [np.concatenate([x, y.view(x.dtype)]) for x, y in zip(held, new)]
        if len(held[0]) >= LEAVES_AT_ONCE:
            cut = np.searchsorted(held[0], held[0][-1])  # the last subtree may go on
            yield from links(*(x[:cut] for x in held))
            held = [x[cut:] for x in held]
    if len(held[0]):
        yield from links(*held)


def _masks(low: int, high: int, bits: int) -> list[int]:
    """Signed longs that clear ``bits`` of the bits low..high-1, counted from the top."""
    return [int(np.uint64(~sum(1 << (63 - b) for b in wiped) % 2**64).view(np.int64))
            for wiped in combinations(range(low, high), bits)]


def fingerprint_links(leaves: DataFrame) -> DataFrame:
    """Links (a, b) that connect all nodes whose bits differ in at most three places.

    ``leaves`` has one row (bits, node) per distinct fingerprint.
    """
    turned = [F.struct(F.lit(r).alias("turn"), (
        F.shiftleft("bits", 16 * r).bitwiseOR(F.shiftrightunsigned("bits", 64 - 16 * r)) if r else F.col("bits")
    ).alias("value")) for r in range(4)]
    rows = leaves.select("node", F.explode(F.array(*turned)).alias("x")).select(
        F.xxhash64("x.turn", F.shiftrightunsigned("x.value", 48)).alias("cell"), "x.value", "node")
    dealt = None
    for low, high, bits in (*SPLITS, (64, 64, 0)):
        large = rows.groupBy("cell").count().where(F.col("count") > SUBTREE_LEAVES).select("cell")
        last = low == 64 or large.isEmpty()
        part = rows if last else rows.join(large, "cell", "left_anti")
        dealt = part if dealt is None else dealt.unionByName(part)
        if last:
            break
        own = int(np.uint64(2**(64 - low) - 2**(64 - high)).view(np.int64))  # the cell stands for the bits before
        wiped = F.explode(F.array(*map(F.lit, _masks(low, high, bits)))).alias("mask")
        rows = kept_result(rows.join(large, "cell", "left_semi").select("*", wiped).select(
            F.xxhash64("cell", "mask", F.col("value").bitwiseAND(F.col("mask")).bitwiseAND(F.lit(own))).alias("cell"),
            "value", "node"))
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(_join_subtrees, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, ...).

    Documents link when their fingerprints differ in at most three bits; component_id is the
    smallest doc_id reachable over links, the document itself included. Null and wordless texts have
    the fingerprint zero and link like any other. Repeated rows each return. A row without doc_id gets the
    component of its fingerprint (null if only such rows reach it). Other columns are ignored.
    """
    marked = kept_result(fingerprints(docs, shingle_words))
    leaves = kept_result(marked.groupBy("bits").agg(F.min("doc_id").alias("node")))
    groups = smallest_reachable(fingerprint_links(leaves.where("node is not null")))
    named = leaves.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return simhash_groups(read_corpus(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of smallest doc_id left of each near-duplicate group.

    Rows that share a doc_id are one document and stay or go together; rows without doc_id stay.
    """
    gone = simhash_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")

"""Passages that repeat across documents, also with words changed, added or left out.

Every run of five words is a seed, so a passage with a fifth of its words changed still shares some. Seeds travel packed,
many to a row, to the task of their hash, which finds the earliest document of each. A seed matches that document only,
which keeps the number of matches linear however many documents share a passage. Where the seeds of a stretch lead to
several places, longer runs across them are keyed on their own, so that a passage put together from common sentences finds the
document that has all of it. The matches of two documents are chained in order, with a cost for gaps, through a Fenwick
tree; chains are then aligned word by word, which finds their true ends and their edits. Chains of two documents that lie near
each other share one row with the words around them, however often a common line stands in a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.frames import in_parts, read_corpus, stored

SEED_WORDS = 5
#: Runs that are keyed on their own where their seeds lead to several places; the longest finds every exact passage.
LONG_RUNS = (20, 50)
#: Bytes of text whose seeds one task compares, and seeds that a task packs at once.
PART_BYTES, PACKED_SEEDS = 1 << 24, 1 << 20
#: Bytes of a seed's hash that are compared within its part; the others choose the part.
SEED_BYTES = 5
_BASE = 0x9E3779B97F4A7C15
_MATCH_NAMES = ["doc_id", "place", "source_id", "source_place", "run"]
#: Cost of each word between two matches, on either side.
GAP_COST = 0.1
MIN_WORDS, MIN_IDENTITY = 50, 0.8
#: Spans of words are fetched in steps of so many, so that many chains share them.
STEP = 64
_SPANS = ["low", "high", "source_low", "source_high"]
_CHAINS = pa.list_(pa.struct([("x", pa.list_(pa.int32())), ("y", pa.list_(pa.int32()))]))


def word_hashes(text: bytes | None) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, (text or b"").lower().split()), np.uint64)


def seeds(words: np.ndarray) -> np.ndarray:
    """Hashes of the seeds of a text, by place."""
    if len(words) < SEED_WORDS:
        return np.empty(0, np.uint64)
    runs = np.zeros(len(words) - SEED_WORDS + 1, np.uint64)
    for i in range(SEED_WORDS):
        runs = runs * np.uint64(_BASE) + words[i:len(runs) + i]
    runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    # equal seeds in a row (one word over and over) are numbered, so that they match one by one
    new = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    if len(new) < len(runs):
        runs = runs + (np.arange(len(runs)) - np.repeat(new, np.diff(new, append=len(runs)))).astype(np.uint64)
    return runs


def _planes(values: np.ndarray, width: int = 8, steps: bool = False) -> bytes:
    """The lowest ``width`` bytes of whole numbers (or of the steps between them), like bytes together, which compresses well."""
    values = np.diff(values.astype("<i8", copy=False), prepend=0) if steps else np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes, width: int = 8, steps: bool = False) -> np.ndarray:
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    values = values.view("<i8").ravel()
    return np.cumsum(values) if steps else values


def _packed_seeds(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """One row for each part of the hashes: its seeds, their places, and the documents with their numbers of seeds.

    Of each hash SEED_BYTES travel. Two seeds that agree in them by chance are told apart when their words are aligned.
    """

    def packed(ids: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        sizes = [len(x) for x in found]
        keys = np.concatenate(found)
        doc = np.repeat(np.arange(len(ids)), sizes)
        place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = ((keys >> np.uint64(8 * SEED_BYTES)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        rows = []
        for k in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[k]:cuts[k + 1]]
            docs, counts = np.unique(doc[own], return_counts=True)
            rows.append((int(k), _planes(keys[own], SEED_BYTES), _planes(place[own], steps=True),
                         _planes(np.array(ids, np.int64)[docs], steps=True), _planes(counts)))
        return pa.record_batch([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [[]] * 5, [pa.int32()] + [pa.binary()] * 4)],
                               ["part", "seeds", "places", "docs", "counts"])

    ids, found, size = [], [], 0
    for batch in in_parts(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            found.append(seeds(word_hashes(text.as_py())))
            size += len(found[-1])
            if size >= PACKED_SEEDS:
                yield packed(ids, found)
                ids, found, size = [], [], 0
    if ids:
        yield packed(ids, found)


def _repeated_seeds(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Every place of the seeds that several documents have, with the earliest document and its first place.

    They are packed again, one row for each part of the documents.
    """
    keys, docs, places = [], [], []
    for batch in batches:
        for seed, place, doc, count in zip(*(batch.column(c).to_pylist() for c in ("seeds", "places", "docs", "counts"))):
            keys.append(_from_planes(seed, SEED_BYTES))
            places.append(_from_planes(place, steps=True).astype(np.int32))
            docs.append(np.repeat(_from_planes(doc, steps=True), _from_planes(count)))
    if not keys:
        return
    key, doc, place = map(np.concatenate, (keys, docs, places))
    del keys, docs, places
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    key, doc, place = key[order], doc[order], place[order]
    order = np.lexsort((place, doc))
    key, doc, place = key[order], doc[order], place[order]
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    sizes = np.diff(first, append=len(key))
    shared = np.repeat(doc[order[first]] != doc[order[first + sizes - 1]], sizes)
    earliest = np.full(len(key), -1)
    earliest[order[shared]] = np.repeat(order[first], sizes)[shared]
    own = np.flatnonzero(earliest >= 0)  # by document and place
    source, source_place, doc, place = doc[earliest[own]], place[earliest[own]], doc[own], place[own]
    part = (((doc.astype(np.uint64) * np.uint64(_BASE)) >> np.uint64(32)) % np.uint64(parts)).astype(
        np.uint16 if parts < 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[k]:cuts[k + 1]]
        yield pa.record_batch([pa.array([int(k)], pa.int32()), *(pa.array([x], pa.binary()) for x in (
            _planes(doc[own], steps=True), _planes(place[own].astype(np.int64), steps=True), _planes(source[own]),
            _planes(source_place[own].astype(np.int64), 4)))], ["part", "docs", "places", "sources", "source_places"])


def _matches(doc: np.ndarray, place: np.ndarray, source: np.ndarray, source_place: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Matches of whole documents, sorted by place, and keys of the long runs whose seeds lead to several places."""
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] != place[:-1]) | (source[1:] != source[:-1])
                          | (source_place[1:] != source_place[:-1])])[:len(doc)]  # repeated rows count once
    doc, place, source, source_place = (x[new] for x in (doc, place, source, source_place))
    follows = (doc[1:] == doc[:-1]) & (place[1:] == place[:-1] + 1)
    straight = follows & (source[1:] == source[:-1]) & (source_place[1:] == source_place[:-1] + 1)
    # of matches in a straight row, those that don't overlap and the last one say it all
    start = np.flatnonzero(np.concatenate([[True], ~straight]))
    number = np.arange(len(doc)) - np.repeat(start, np.diff(start, append=len(doc)))
    kept = ((number % SEED_WORDS == 0) | np.concatenate([~straight, [True]])) & (doc != source)
    columns = [x[kept] for x in (doc, place, source, source_place)]
    yield pa.record_batch([*map(pa.array, columns), pa.nulls(int(kept.sum()), pa.int64())], _MATCH_NAMES)
    # the earliest place of a seed stands for the seed
    value = (source.astype(np.uint64) * np.uint64(_BASE) + source_place.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(29)
    gaps, bends = (np.concatenate([[0], np.cumsum(~x)]) for x in (follows, straight))
    for size in LONG_RUNS:
        n = size - SEED_WORDS + 1
        if len(doc) < n:
            continue
        at = np.flatnonzero((gaps[n - 1:] == gaps[:len(gaps) - n + 1]) & (bends[n - 1:] > bends[:len(bends) - n + 1]))
        key = np.full(len(at), size, np.uint64)
        for i in range(n):
            key = key * np.uint64(_BASE) + value[at + i]
            key ^= key >> np.uint64(32)
        yield pa.record_batch([pa.array(doc[at]), pa.array(place[at]), pa.nulls(len(at), pa.int64()),
                               pa.array(np.full(len(at), size, np.int32)), pa.array(key.view(np.int64))], _MATCH_NAMES)


def _match_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matches of the documents of one part, some whole documents at a time."""
    held = []
    for batch in batches:
        for doc, place, source, source_place in zip(*(c.to_pylist() for c in batch.columns[1:])):
            held.append((_from_planes(doc, steps=True), _from_planes(place, steps=True).astype(np.int32), _from_planes(source),
                         _from_planes(source_place, 4).astype(np.int32)))
    if not held:
        return
    columns = [np.concatenate(x) for x in zip(*held)]
    del held
    order = np.lexsort(columns[1::-1])
    if ((np.diff(columns[0][order]) == 0) & (np.diff(columns[1][order]) == 0)).any():  # rows that share a doc_id
        order = np.lexsort(columns[::-1])
    columns = [x[order] for x in columns]
    at = 0
    while at < len(order):  # up to the end of the document that reaches the next 200,000 matches
        last = columns[0][min(at + 200_000, len(order)) - 1]
        end = int(np.searchsorted(columns[0], last, "right"))
        yield from _matches(*(x[at:end] for x in columns))
        at = end


def chains(x: np.ndarray, y: np.ndarray) -> list[list[int]]:
    """Chains of at least two matches (x, y), each used once, best first; both places grow along a chain."""
    score, before = _straight_scores(x, y) if (np.diff(x) > 0).all() and (np.diff(y) > 0).all() else _scores(x, y)
    out, used = [], [False] * len(x)
    for i in sorted(range(len(x)), key=score.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if len(chain) > 1:
            out.append(chain[::-1])
    return out


def _straight_scores(x: np.ndarray, y: np.ndarray) -> tuple[list[float], list[int]]:
    """Like _scores where both places grow from match to match: the one just before is then the best to follow."""
    score, before = [float(SEED_WORDS)], [-1]
    for i, cost in enumerate((GAP_COST * (np.diff(x) + np.diff(y))).tolist()):
        gain = score[i] - cost
        score.append(SEED_WORDS + max(0.0, gain))
        before.append(i if gain > 0 else -1)
    return score, before


def _scores(x: np.ndarray, y: np.ndarray) -> tuple[list[float], list[int]]:
    """Best score of a chain up to each match, and the match before it there (-1: none)."""
    order = np.lexsort((-y, x))  # of equal x the largest y comes first, so none follows another
    ranks = np.unique(y, return_inverse=True)[1] + 1
    size = int(ranks.max())
    tree: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)  # best score so far, gap cost taken back, by rank of y
    score, before = np.zeros(len(x)), np.full(len(x), -1)
    for i in order:
        cost, at, best = GAP_COST * float(x[i] + y[i]), int(ranks[i]) - 1, (0.0, -1)
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - cost
        if best[1] >= 0 and gain > 0:
            before[i] = best[1]
        score[i] = SEED_WORDS + max(0.0, gain if best[1] >= 0 else 0.0)
        entry, at = (score[i] + cost, int(i)), int(ranks[i])
        while at <= size:
            if entry > tree[at]:
                tree[at] = entry
            at += at & -at
    return score.tolist(), before.tolist()


def _span(first: int | np.ndarray, last: int | np.ndarray) -> tuple:
    """Where the words begin and end that aligning a chain may need, from its first and last place."""
    room = SEED_WORDS + 2 * MIN_WORDS
    return np.maximum(0, (first - room) // STEP * STEP), -(-(last + room) // STEP) * STEP


def _apart(group: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Numbers of the groups after each is split where its spans leave a gap."""
    order = np.lexsort((low, group))
    base = group[order] << 32
    reach = np.maximum.accumulate(base + high[order])
    out = np.empty_like(group)
    out[order] = np.cumsum(np.concatenate([[0], base[1:] + low[order][1:] > reach[:-1]]))
    return out


def regions(pair: np.ndarray, spans: list[np.ndarray]) -> np.ndarray:
    """Numbers from 0 of the regions of chains, whose spans (low, high, source_low, source_high) leave no gap in either document.

    So a region is never longer than the spans of its chains together.
    """
    group, n = _apart(_apart(pair, *spans[:2]), *spans[2:]), 0
    while n <= group.max():
        n = int(group.max()) + 1
        group = _apart(_apart(group, *spans[:2]), *spans[2:])
    return group


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each pair of documents, one row for each region of them; matches come sorted by pair."""

    def chained(doc: np.ndarray, source: np.ndarray, x: np.ndarray, y: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((y, x, source, doc))
        doc, source, x, y = (z[order] for z in (doc, source, x, y))
        same = (doc[1:] == doc[:-1]) & (source[1:] == source[:-1])
        new = np.concatenate([[True], ~same | (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
        doc, source, x, y = (z[new] for z in (doc, source, x, y))
        # the first link of a chain costs less than a seed is worth; most pairs have no two matches so near each other
        same = (doc[1:] == doc[:-1]) & (source[1:] == source[:-1])
        near = same & (GAP_COST * np.diff(x) < SEED_WORDS)
        first = np.flatnonzero(np.concatenate([[True], ~same]))
        ends = np.append(first[1:], len(doc))
        links = np.concatenate([[0], np.cumsum(near)])
        rows = []
        for k in np.flatnonzero(links[ends - 1] > links[first]).tolist():
            low, high = int(first[k]), int(ends[k])
            a, b = x[low:high], y[low:high]
            if high - low == 2 and (a[1] - a[0] < SEED_WORDS or not 0 < b[1] - b[0] < SEED_WORDS / GAP_COST - (a[1] - a[0])):
                continue
            rows += [(low, a[chain], b[chain]) for chain in chains(a, b)
                     if np.minimum(np.diff(a[chain]), SEED_WORDS).sum() >= SEED_WORDS]  # two whole seeds, not six equal words
        if not rows:
            return
        pair, *ends = np.array([(low, a[0], a[-1], b[0], b[-1]) for low, a, b in rows], np.int64).T
        spans = [*_span(*ends[:2]), *_span(*ends[2:])]
        region = regions(pair, spans)
        order = np.argsort(region, kind="stable")
        first = np.flatnonzero(np.diff(region[order], prepend=-1))
        whole = [f.reduceat(span[order], first) for f, span in zip((np.minimum, np.maximum) * 2, spans)]
        together = [[rows[i][1:] for i in part] for part in np.split(order, first[1:])]
        own = pair[order[first]]
        yield pa.record_batch([pa.array(doc[own]), pa.array(source[own]), *(pa.array(x, pa.int32()) for x in whole),
                               pa.array(together, _CHAINS)], ["doc_id", "source_id", *_SPANS, "chains"])

    held = None
    for batch in batches:
        new = [c.to_numpy() for c in batch.columns]
        held = new if held is None else [np.concatenate(z) for z in zip(held, new)]
        if len(held[0]):
            last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])  # the last pair may go on
            cut = int(np.argmax(last))
            if cut:
                yield from chained(*(z[:cut] for z in held))
                held = [z[cut:] for z in held]
    if held is not None and len(held[0]):
        yield from chained(*held)


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the asked spans, as four bytes of their hashes each."""
    for batch in in_parts(batches):
        for doc_id, text, asked in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("asked")):
            words = (word_hashes(text.as_py()) >> np.uint64(32)).astype("<u4")
            spans = asked.as_py()
            for at in range(0, len(spans), 1000):
                part = spans[at:at + 1000]
                yield pa.record_batch([
                    pa.array([doc_id] * len(part), pa.int64()), pa.array([s["low"] for s in part], pa.int32()),
                    pa.array([s["high"] for s in part], pa.int32()),
                    pa.array([words[s["low"]:s["high"]].tobytes() for s in part], pa.binary())], ["id", "low", "high", "words"])


def _edits(a: np.ndarray, b: np.ndarray) -> int:
    """Edit distance of two short runs of words."""
    row = np.arange(len(b) + 1)
    for i, word in enumerate(a, 1):
        moved = np.minimum(row[1:] + 1, row[:-1] + (b != word))
        row = np.minimum.accumulate(np.concatenate([[i], moved]) - np.arange(len(b) + 1)) + np.arange(len(b) + 1)
    return int(row[-1])


def _reach(a: np.ndarray, b: np.ndarray, loss: int) -> tuple[int, int]:
    """How far two runs stay alike from their start on, and the words that differ on the way, each worth ``loss`` equal ones."""
    n = min(len(a), len(b))
    if not n:
        return 0, 0
    same = a[:n] == b[:n]
    if not same[:8 // loss + 1].any():  # lost before anything was gained
        return 0, 0
    score = np.cumsum(np.where(same, 1, -loss))
    lost = np.flatnonzero(np.maximum.accumulate(np.maximum(score, 0)) - score > 8)
    score = score[:lost[0]] if len(lost) else score
    if not len(score) or score.max() <= 0:
        return 0, 0
    far = int(score.argmax()) + 1
    return far, int((~same[:far]).sum())


def _extend(a: np.ndarray, b: np.ndarray, loss: int) -> tuple[int, int, int]:
    """How far two runs belong together from their start on, also past words that only one of them has, and the edits."""
    i = j = edits = 0
    while True:
        steps = [(*_reach(a[i:], b[j:], loss), 0, 0)]
        if steps[0][0] < min(len(a) - i, len(b) - j) or steps[0][1]:  # not all equal to the end of one
            steps += [(*_reach(a[i + p:], b[j + q:], loss), p, q) for p, q in ((1, 0), (0, 1), (2, 0), (0, 2))]
        far, wrong, p, q = max(steps, key=lambda s: s[0] - 4 * (s[1] + s[2] + s[3]))
        if not far or (p or q) and far < SEED_WORDS:
            return i, j, edits
        i, j, edits = i + p + far, j + q + far, edits + p + q + wrong


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, loss: int = 4) -> tuple[int, int, int, int, int]:
    """Ends of the alignment through the matches (x, y) of two runs of words, and its edits.

    The ends are cut where changes are dense; only if too few words are left do they go on while most words are equal.
    """
    back, source_back, edits = _extend(a[:x[0]][::-1], b[:y[0]][::-1], loss)
    i, j = int(x[0]), int(y[0])
    for p, q in zip(x.tolist(), y.tolist()):
        if p > i or q > j:  # words between this match and the part aligned so far
            edits += _edits(a[i:max(i, p)], b[j:max(j, q)]) + max(0, i - p) + max(0, j - q)
        i, j = p + SEED_WORDS, q + SEED_WORDS
    far, source_far, more = _extend(a[i:], b[j:], loss)
    if i + far - int(x[0]) + back < MIN_WORDS and loss > 1:
        return align(a, b, x, y, 1)
    return int(x[0]) - back, i + far, int(y[0]) - source_back, j + source_far, edits + more


def _aligned_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start_word", "end_word", "source_id", "source_start", "source_end", "n_edits"]
    for batch in in_parts(batches):
        rows = []
        for r in range(batch.num_rows):
            doc_id, source_id, found, region_low, region_source_low, words, source_words = (c[r].as_py() for c in batch.columns)
            words, source_words = np.frombuffer(words, "<u4"), np.frombuffer(source_words, "<u4")
            for chain in found:
                x, y = np.array(chain["x"]), np.array(chain["y"])
                (low, high), (source_low, source_high) = _span(x[0], x[-1]), _span(y[0], y[-1])
                a0, a1, b0, b1, edits = align(
                    words[low - region_low:high - region_low],
                    source_words[source_low - region_source_low:source_high - region_source_low], x - low, y - source_low)
                if a1 - a0 >= MIN_WORDS and edits <= (1 - MIN_IDENTITY) * (a1 - a0):
                    rows.append((doc_id, a0 + low, a1 + low, source_id, b0 + source_low, b1 + source_low, edits))
        yield pa.record_batch([pa.array(v, pa.int64()) for v in list(zip(*rows)) or [[]] * 7], names)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least MIN_WORDS words that a document shares with one of smaller doc_id.

    Returns (doc_id, start_word, end_word, source_id, source_start, source_end, n_edits); words are separated by ASCII
    white space, letter case is ignored, ends are exclusive. A passage shared by many documents is
    reported once for each of them, against the earliest that has its seeds. At most a fifth of the words may
    differ. Null and short texts have no passages, rows without doc_id take no part, a repeated row only
    repeats results, and other columns are ignored.
    """
    texts = docs.where(docs["doc_id"].isNotNull() & docs["text"].isNotNull()).select(
        docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    repeated = texts.mapInArrow(
        lambda batches: _packed_seeds(batches, parts), "part int, seeds binary, places binary, docs binary, counts binary"
    ).repartitionById(parts, "part").mapInArrow(
        lambda batches: _repeated_seeds(batches, parts), "part int, docs binary, places binary, sources binary, source_places binary")
    found = stored(repeated.repartitionById(parts, "part").mapInArrow(
        _match_rows, "doc_id long, place int, source_id long, source_place int, run long"), "passage-matches")
    runs = found.where("run is not null").select("run", "doc_id", "place", F.col("source_place").alias("size"))
    earliest = runs.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last")).where(
        "first.doc_id < last")
    ends = F.explode(F.array(F.lit(0), F.col("size") - SEED_WORDS))  # a chain needs two matches
    matches = found.where("run is null").select("doc_id", "source_id", "place", "source_place").union(
        runs.join(earliest, "run").where("doc_id <> first.doc_id").select("doc_id", "place", "first", ends.alias("on")).selectExpr(
            "doc_id", "first.doc_id", "place + on", "first.place + on"))
    pairs = ["doc_id", "source_id"]
    chained = stored(matches.repartition(*pairs).sortWithinPartitions(*pairs).mapInArrow(
        _chain_rows, "doc_id long, source_id long, low int, high int, source_low int, source_high int, "
        "chains array<struct<x: array<int>, y: array<int>>>"), "passage-chains")
    asked = chained.select(F.col("doc_id").alias("id"), "low", "high").union(
        chained.select("source_id", "source_low", "source_high")).distinct().groupBy("id").agg(
        F.collect_list(F.struct("low", "high")).alias("asked"))
    words = stored(texts.join(asked, texts["doc_id"] == asked["id"]).select("doc_id", "text", "asked").mapInArrow(
        _span_rows, "id long, low int, high int, words binary"), "passage-words")
    source = words.select(F.col("id").alias("source_id"), F.col("low").alias("source_low"),
                          F.col("high").alias("source_high"), F.col("words").alias("source_words"))
    both = chained.join(words.withColumnRenamed("id", "doc_id"), ["doc_id", "low", "high"]).join(
        source, ["source_id", "source_low", "source_high"])
    return both.select("doc_id", "source_id", "chains", "low", "source_low", "words", "source_words").mapInArrow(
        _aligned_rows, "doc_id long, start_word long, end_word long, source_id long, source_start long, source_end long, "
        "n_edits long")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return repeated_passages(read_corpus(spark, folder, "documents"))

"""Removal of repeated lines, also when one word was changed, added or left out.

Every distinct line stands for its earliest occurrence. Two lines one word apart share their first or their last
half, so only lines that share a half go on. Those emit their deletion neighbourhood, one hashed variant per
word left out of the other half. Equal variants prove the distance: with the same position one word was changed,
and a variant equal to a whole line has one word more. Each variant needs only its earliest line, so a
line with a million near copies costs a million rows and never pairs of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashlens.llm.frames import in_parts, read_corpus, stored, unused_name

#: Shorter lines are repeated only if all their words are equal: one word is too much of them.
MIN_FUZZY_WORDS = 8
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _halves(words: list[bytes]) -> list[int]:
    """Hashes of first and last halves by turns. Two lines share half as many words as the shorter one has."""
    n, out = len(words), []
    if n >= MIN_FUZZY_WORDS:
        for half in {n // 2, (n - 1) // 2}:
            out += [_signed(xxhash.xxh64_intdigest(b" ".join(part), half)) for part in (words[:half], words[-half:])]
    return out


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first occurrence of each line in each document, and the numbers of the others."""
    for batch in in_parts(batches):
        rows: list[tuple] = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            seen: dict[int, tuple] = {}
            for number, line in enumerate((text.as_py() or b"").lower().split(b"\n")):
                if words := line.split():
                    key = _signed(xxhash.xxh64_intdigest(b" ".join(words)))
                    if key in seen:
                        seen[key][3].append(number)
                    else:
                        seen[key] = (doc_id, number, key, [], _halves(words))
            rows += seen.values()
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        yield pa.record_batch([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                              ["doc_id", "line", "key", "again", "halves"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashed variants of the asked lines; kind: c for one word changed, m for one word missing, w for the whole line.

    Words are left out only where a line may differ: behind a first half that it shares, before a last half.
    """
    for batch in in_parts(batches):
        for doc_id, text, by_first, by_last in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                                   batch.column("by_first").to_pylist(), batch.column("by_last").to_pylist()):
            lines = (text.as_py() or b"").lower().split(b"\n")
            for number in {*by_first, *by_last}:
                words = lines[number].split()
                n = len(words)
                out = slice((n - 1) // 2 if number not in by_last else 0, n - (n - 1) // 2 if number not in by_first else n)
                hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
                powers = np.cumprod(np.full(n, _BASE, np.uint64))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * powers)])
                less = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_BACK)  # later words move one place forward
                changed = (less ^ (np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))) * np.uint64(_BASE)
                variant = np.concatenate([changed[out], less[out], sums[-1:]]).view(np.int64)
                n = out.stop - out.start
                yield pa.record_batch(
                    [pa.array(variant), pa.array(["c"] * n + ["m"] * n + ["w"]), pa.array([doc_id] * len(variant), pa.int64()),
                     pa.array([number] * len(variant), pa.int32())], ["variant", "kind", "doc_id", "line"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small record batches joined into fewer."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= 50_000:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines): the numbers (from 0) of the lines of each document that repeat an earlier line.

    A line repeats another if their words are equal but for letter case and white space, or, from
    MIN_FUZZY_WORDS words on, if one word is changed, added or missing. Earlier means a smaller doc_id, then
    a smaller line number. Lines without words never count. Rows without doc_id take no part, and rows that
    share a doc_id are one document.
    """
    texts = docs.where(docs["doc_id"].isNotNull()).select(
        docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary").alias("text"))
    lines = stored(texts.mapInArrow(
        _line_rows, "doc_id long, line int, key long, again array<int>, halves array<long>"), "lines")
    place = F.struct("doc_id", "line")
    first = stored(lines.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("line", "doc_id").alias("line"), F.first("halves").alias("halves")),
        "first-lines")
    halves = first.select("doc_id", "line", F.posexplode("halves").alias("at", "half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    asked = halves.join(shared, "half", "left_semi").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("at") % 2 == 0, F.col("line"))).alias("by_first"),
        F.collect_set(F.when(F.col("at") % 2 == 1, F.col("line"))).alias("by_last"))
    variants = stored(texts.join(asked, "doc_id").mapInArrow(
        lambda batches: _merged(_variants(batches)), "variant long, kind string, doc_id long, line int"), "line-variants")
    # a variant of one line only says nothing; the others are stored, so that the join can deal out a very common one
    earliest = stored(variants.groupBy("variant").agg(
        F.count("*").alias("n"), *(F.min(F.when(F.col("kind") == kind, place)).alias(kind) for kind in "cmw")).where("n > 1"), "shared-variants")
    near = variants.join(earliest, "variant").where(
        F.when(F.col("kind") == "c", F.col("c")).when(F.col("kind") == "m", F.col("w")).otherwise(F.col("m")) < place
    ).select("doc_id", "line").distinct().withColumn("near", F.lit(True))
    kept = first.join(near, ["doc_id", "line"], "left").where("near is null").select(
        "key", F.col("doc_id").alias("kept_id"))
    found = lines.join(kept, (lines["key"] == kept["key"]) & (lines["doc_id"] == kept["kept_id"]), "left").select(
        "doc_id", F.when(F.col("kept_id").isNull(), F.concat("again", F.array("line"))).otherwise(F.col("again")).alias("x"))
    return found.where("size(x) > 0").groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("x")))).alias("lines"))


@F.arrow_udf(StringType())
def _without_lines(text: pa.Array, lines: pa.Array) -> pa.Array:
    out = []
    for value, gone in zip(text.to_pylist(), lines.to_pylist()):
        if value is not None and gone:
            gone = set(gone)
            value = "\n".join(x for i, x in enumerate(value.split("\n")) if i not in gone)
        out.append(value)
    return pa.array(out, pa.string())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; see repeated_lines.

    All rows and other columns stay as they are; a text may become empty. ``n_chars``, if present, is counted anew
    for changed texts.
    """
    name, key = unused_name(docs, "repeated"), unused_name(docs, "repeated_in")
    found = repeated_lines(docs).select(F.col("doc_id").alias(key), F.col("lines").alias(name))
    joined = docs.join(found, docs["doc_id"] == found[key], "left")
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(_without_lines("text", name))
    out = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(*docs.columns)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table with repeated lines taken out."""
    return drop_repeated_lines(read_corpus(spark, folder, "documents"))

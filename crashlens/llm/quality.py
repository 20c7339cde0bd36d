"""Quality rules for documents: length, repetition, and perplexity under a model of the corpus itself.

The language model is a modified Kneser-Ney model of the letters (UTF-8 bytes) inside words. Spark counts the
n-grams of every document and derives the probabilities; the model is stored as one sorted array of
hashes beside an array of logarithms. Tables of numbers, symbol soup, shouting and text in the wrong
language spell words unlike the bulk of their language, so their perplexity leaves the language's band on one side
or the other.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.frames import in_parts, kept_result, read_corpus, unused_name

MIN_WORDS = 50
#: Highest share (percent) of words in 3-word windows that occur again in the text.
MAX_REPEATED = 50
SYMBOLS = b"#*$%&|<>"
ORDER = 4
#: Entries of the stored model are hashed to so many bits, which bounds it at 2^25 entries of 8 bytes.
HASH_BITS = 25
#: Width of a language's perplexity band beyond its quartiles, in interquartile ranges of log perplexity.
BAND_WIDTH = 3.0
#: Words whose scores a task remembers.
WORDS_HELD = 300_000

BASE_DDL = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def base_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The five counts of BASE_DDL for one UTF-8 text (null: an empty text)."""
    text = text or b""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeated = 0
    if len(words) > 3:
        h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[which] > 1)
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[again + k] = True
        repeated = int(covered.sum())
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated)


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED * n_words


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams (bytes packed into a long) that spell each word and its end, and where each word's begin."""
    gap = b" " * (ORDER - 1)
    letters = np.frombuffer(gap.join([b"", *words, b""]), np.uint8).astype(np.int64)
    grams = sum(letters[i:len(letters) - ORDER + 1 + i] << 8 * (ORDER - 1 - i) for i in range(ORDER))
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    first = np.cumsum(sizes) - sizes  # in the result
    at = np.arange(sizes.sum()) + np.repeat(np.arange(len(words)) * (ORDER - 2), sizes)
    return grams[at], first


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        words: dict[str, Counter] = defaultdict(Counter)
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            words[lang].update((text.as_py() or b"").split())
        for lang, counted in words.items():
            if counted:
                grams, first = _spelled(list(counted))
                times = np.repeat(np.fromiter(counted.values(), np.int64), np.diff(first, append=len(grams)))
                found, which = np.unique(grams, return_inverse=True)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(
                    np.bincount(which, times, len(found)).astype(np.int64))], ["lang", "gram", "n"])


def _discounted(counts: DataFrame) -> DataFrame:
    """``counts`` (lang, gram, n) with the modified Kneser-Ney discount of each count, from counts of counts."""
    of = counts.groupBy("lang").agg(*(F.sum((F.col("n") == k).cast("double")).alias(f"c{k}") for k in (1, 2, 3, 4)))
    y = "(c1 / (c1 + 2 * c2))"
    for k in (1, 2, 3):  # tables too small for the estimate get half a count, one and one and a half
        raw = F.expr(f"CASE WHEN c{k} > 0 AND c{k + 1} > 0 AND c1 > 0 THEN {k} - {k + 1} * {y} * c{k + 1} / c{k} END")
        of = of.withColumn(f"d{k}", F.when((raw > 0) & (raw < k), raw).otherwise(k / 2))
    # one row for each language; a join by language would draw its n-grams into one task
    return counts.join(F.broadcast(of), "lang").withColumn("d", F.expr("CASE n WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END")).select(
        "lang", "gram", "n", "d")


def kneser_ney(counts: DataFrame) -> DataFrame:
    """(kind, lang, gram, value): natural logs of a modified Kneser-Ney model from its highest-order counts.

    Kind 2m holds the interpolated probability of an m-gram, kind 2m+1 the weight that a context of m
    letters gives to the next lower order.
    """
    levels = {ORDER: counts}
    for m in range(ORDER - 1, 0, -1):  # lower orders count the distinct letters seen before
        levels[m] = levels[m + 1].groupBy("lang", F.expr(f"gram & {256**m - 1}").alias("gram")).agg(F.count("*").alias("n"))
    lower, out = None, None
    for m in range(1, ORDER + 1):
        around = Window.partitionBy("lang", F.expr("shiftright(gram, 8)"))  # at most 256 grams share a context
        rows = _discounted(levels[m]).select(
            "lang", "gram", ((F.col("n") - F.col("d")) / F.sum("n").over(around)).alias("own"),
            (F.sum("d").over(around) / F.sum("n").over(around)).alias("rest"))
        if lower is None:
            rows = rows.withColumn("p", F.col("own") + F.col("rest") / 256)
        else:
            rows = rows.join(lower.select("lang", F.col("gram").alias("tail"), F.col("p").alias("below")),
                             (rows["gram"].bitwiseAND(F.lit(256**(m - 1) - 1)) == F.col("tail"))
                             & (rows["lang"] == lower["lang"])).select(
                rows["lang"], "gram", "rest", (F.col("own") + F.col("rest") * F.col("below")).alias("p"))
        lower = kept_result(rows)
        part = lower.select(F.lit(2 * m).alias("kind"), "lang", "gram", F.log("p").alias("value")).union(
            lower.groupBy("lang", F.expr("shiftright(gram, 8)")).agg(F.first("rest").alias("rest")).select(
                F.lit(2 * m - 1), "lang", F.col("shiftright(gram, 8)"), F.log("rest")))
        out = part if out is None else out.union(part)
    return out


def _keys(kind: int | np.ndarray, lang: int | np.ndarray, gram: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = gram.astype(np.uint64) * np.uint64(16) + np.asarray(kind, np.uint64)
        for salt in (np.asarray(lang, np.uint64), np.uint64(0x94D049BB133111EB)):
            x = (x ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
            x ^= x >> np.uint64(29)
    return (x >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        langs = b.column("lang").dictionary_encode()
        codes = np.array([_lang_code(x) for x in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
        keys = _keys(b.column("kind").to_numpy(), codes, b.column("gram").to_numpy()) if b.num_rows else np.empty(0, "i4")
        yield pa.record_batch([pa.array(keys), b.column("value")], ["key", "value"])


def _lang_code(lang: str) -> int:
    return zlib.crc32(lang.encode())


class WordModel:
    """Sorted hash array of the model's entries, and the logarithms beside it."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.held: dict[str, dict[bytes, float]] = {}

    def _look_up(self, kind: int, lang: int, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = _keys(kind, lang, gram)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.values[at]

    def _log_p(self, lang: int, grams: np.ndarray) -> np.ndarray:
        out, left = np.zeros(len(grams)), np.arange(len(grams))
        for m in range(ORDER, 0, -1):
            gram = grams[left] & (256**m - 1)
            found, value = self._look_up(2 * m, lang, gram)
            out[left[found]] += value[found]
            left, gram = left[~found], gram[~found]
            if not len(left):
                return out
            seen, weight = self._look_up(2 * m - 1, lang, gram >> 8)
            out[left[seen]] += weight[seen]
        out[left] -= np.log(256)
        return out

    def log_perplexities(self, langs: list[str], texts: list[list[bytes]]) -> list[float | None]:
        """Mean negative log probability of the letters of each text's words; none without words."""
        out: list[float | None] = [None] * len(texts)
        for lang in set(langs) if len(self.keys) else ():
            own = [i for i, x in enumerate(langs) if x == lang and texts[i]]
            held = self.held.setdefault(lang, {})
            if new := list(set().union(*(texts[i] for i in own)).difference(held)):
                grams, first = _spelled(new)
                grams, which = np.unique(grams, return_inverse=True)  # words share most of their letters' n-grams
                held.update(zip(new, np.add.reduceat(self._log_p(_lang_code(lang), grams)[which], first).tolist()))
            for i in own:
                out[i] = -sum(map(held.__getitem__, texts[i])) / (sum(map(len, texts[i])) + len(texts[i]))
            if sum(map(len, self.held.values())) > WORDS_HELD:  # the words met first, which are the frequent ones, stay
                for word in new:
                    del held[word]
        return out


def _language(docs: DataFrame) -> Column:
    return F.coalesce(docs["lang"].cast("string"), F.lit(""))


def fit_word_model(docs: DataFrame) -> WordModel:
    """The letter model of each language, counted over all of ``docs`` (text, lang)."""
    rows = docs.select(docs["text"].cast("binary").alias("text"), _language(docs).alias("lang"))
    counts = kept_result(rows.mapInArrow(_count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")))
    hashed = kneser_ney(counts).mapInArrow(_hash_rows, "key int, value double").groupBy("key").agg(
        F.max("value").cast("float").alias("value")).toArrow()
    order = np.argsort(keys := hashed.column("key").to_numpy())
    return WordModel(keys[order], hashed.column("value").to_numpy()[order])


def _text_parts(text: pa.Array, lang: pa.Array, rows: int = 500) -> Iterator[tuple[list[bytes], list[str]]]:
    for at in range(0, len(text), rows):
        yield [x or b"" for x in text.slice(at, rows).to_pylist()], lang.slice(at, rows).to_pylist()


def _perplexities(model: WordModel) -> Callable:
    @F.arrow_udf("double")
    def log_perplexity(text: pa.Array, lang: pa.Array) -> pa.Array:
        scores = [model.log_perplexities(langs, [x.split() for x in texts]) for texts, langs in _text_parts(text, lang)]
        return pa.array(list(chain.from_iterable(scores)), pa.float64())
    return log_perplexity


def fit_bands(docs: DataFrame, model: WordModel) -> dict[str, tuple[float, float]]:
    """Lowest and highest log perplexity accepted in each language (one row per language).

    The quartiles are taken over all documents long enough for the length rule.
    """
    text = docs["text"].cast("binary")
    scored = docs.where(F.length("text") >= 2 * MIN_WORDS - 1).select(
        _language(docs).alias("lang"), _perplexities(model)(text, _language(docs)).alias("score"))
    quartiles = scored.groupBy("lang").agg(F.percentile_approx("score", [0.25, 0.75], 1000).alias("q")).where("q is not null")
    return {lang: (q[0] - BAND_WIDTH * max(q[1] - q[0], 0.01), q[1] + BAND_WIDTH * max(q[1] - q[0], 0.01))
            for lang, q in quartiles.collect()}


def quality_verdict(docs: DataFrame) -> Column:
    """A struct column for ``docs``: the counts of BASE_DDL, log_perplexity, base_failed and kept.

    ``docs`` needs columns text and lang. Null texts are empty and fail the length rule; a null lang is a
    language of its own. A language without a band (no document long enough) keeps what the base rules keep.
    """
    model = fit_word_model(docs)
    bands = fit_bands(docs, model)

    @F.arrow_udf(f"{BASE_DDL}, log_perplexity double, base_failed boolean, kept boolean")
    def verdict(text: pa.Array, lang: pa.Array) -> pa.Array:
        rows = []
        for texts, langs in _text_parts(text, lang):
            scores = model.log_perplexities(langs, [x.split() for x in texts])
            for value, language, score in zip(texts, langs, scores):
                counts = base_counts(value)
                failed = base_failed(counts[0], counts[4])
                low, high = bands.get(language, (-np.inf, np.inf))
                rows.append((*counts, score, failed, not failed and (score is None or low <= score <= high)))
        kinds = [pa.int64()] * 5 + [pa.float64(), pa.bool_(), pa.bool_()]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity", "base_failed", "kept"]
        return pa.StructArray.from_arrays(
            [pa.array(x, t) for x, t in zip(list(zip(*rows)) or [[]] * 8, kinds)], names=names)

    return verdict(docs["text"].cast("binary"), _language(docs))


def score_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, counts, log_perplexity, base_failed, kept) for every row of ``docs``, repeated rows included."""
    return docs.select("doc_id", quality_verdict(docs).alias("v")).select("doc_id", "v.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of the whole ``documents`` table."""
    return score_quality(read_corpus(spark, folder, "documents"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the quality rules reject."""
    verdict = unused_name(docs, "verdict")
    return docs.withColumn(verdict, quality_verdict(docs)).where(f"{verdict}.kept").drop(verdict)

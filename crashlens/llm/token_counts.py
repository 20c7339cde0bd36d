"""Token counts of documents, with a cache keyed by digests of the content and of the tokenizer.

The cache is a Parquet table that only grows. A run encodes each distinct text that the cache lacks once, appends
the counts, and joins all documents to them by digest. A new tokenizer file has a new digest, so old counts never
leak into its results.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm.frames import in_parts, read_corpus, stored
from crashlens.session import work_path
from crashlens.sources.landed import read_or_empty

CACHE_DDL = "version string, digest binary, n_tokens long"
TOKEN_LIMIT = 1024
#: Words with their token counts that a worker remembers.
WORDS_HELD = 150_000
_WORDS = re.compile(r"\s*\S+|\s+")
#: Python takes these for white space, tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class TokenCounter:
    """Counts tokens as the tokenizer's ``encode`` gives them, special strings inside texts included."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        #: Byte-level splitting never joins a word to the white space after it, so words can be counted one by one.
        self.by_word = (
            parts.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and all(
                not re.search(r"\s", x["content"]) and not (x["lstrip"] or x["rstrip"] or x["single_word"])
                for x in parts.get("added_tokens", [])))
        self.held: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        if not self.by_word or _SEPARATORS.search(text):
            return self._encoded([text])[0]
        words = _WORDS.findall(text)
        new = list(set(words).difference(self.held))
        self.held.update(zip(new, self._encoded(new)))
        total = sum(map(self.held.__getitem__, words))
        if len(self.held) > WORDS_HELD:  # the words met first, which are the frequent ones, stay
            for word in new:
                del self.held[word]
        return total


@lru_cache(1)
def _counter(definition: str) -> TokenCounter:
    """The worker's counter, kept from task to task with the words it knows."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text, ...).

    ``tokenizer_path`` is a tokenizers JSON file on the driver, ``cache_path`` a table in storage that all executors
    reach; it is made by the first run. Null texts count as empty ones; that is the only normalisation, since anything
    else (case, white space) can change a count. Repeated rows each return; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    content = F.coalesce(docs["text"], F.lit(""))
    digest = F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in in_parts(batches):
            counts = pa.array([counter.count(x.as_py()) for x in batch.column("text")], pa.int64())
            yield pa.record_batch([batch.column("digest"), counts], ["digest", "n_tokens"])

    def cached() -> DataFrame:
        rows = read_or_empty(spark, cache_path, CACHE_DDL).where(F.col("version") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))  # a repeated append adds equal rows

    # copies are merged before the join, so a text with very many copies moves about once per task
    misses = docs.select(digest, content.alias("text")).dropDuplicates(["digest"]).join(cached(), "digest", "left_anti")
    misses.mapInArrow(run, "digest binary, n_tokens long").select(
        F.lit(version).alias("version"), "digest", "n_tokens").write.mode("append").parquet(cache_path)
    known = stored(cached(), "known-counts")  # as a stored table, so that the join can deal out the copies of one text
    return docs.select("doc_id", F.octet_length(content).cast("long").alias("n_bytes"), digest).join(known, "digest").select(
        "doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table; over_limit marks texts beyond the context length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_corpus(spark, folder, "documents"), tokenizer, work_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

"""The corpus pipeline: documents are filtered, deduplicated, mixed and encoded, stage by stage.

Each stage takes the documents that the stage before kept. ``run`` writes each result as Parquet under the shared
folder and reads it again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.frames import read_corpus
from crashlens.llm.lines import drop_repeated_lines
from crashlens.llm.mixing import TARGET_SHARES, UNWANTED, apply_mixture, label_domains
from crashlens.llm.pieces import default_model, encode_documents
from crashlens.llm.quality import drop_low_quality
from crashlens.llm.simhash import drop_near_duplicates
from crashlens.session import work_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the length, repetition and perplexity rules."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier line."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with junk and toxic text thinned out to at most their shares; good text stays when they are rare."""
    return apply_mixture(docs, label_domains(read_corpus(spark, folder, "labels")), TARGET_SHARES, UNWANTED)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mixture", source_mixture),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over the ``documents`` table of ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

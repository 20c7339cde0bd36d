"""An upsert store for Structured Streaming: an append-only log merged on read.

Each micro-batch reduces its rows to one candidate per key (the batch's latest
fetch) and appends them to ``<store>/log/batch_id=<id>/attempt=<uuid>``. Nothing
is ever overwritten or deleted: a batch replayed after a failure appends the
same candidates again, and since the merge keeps one winner per key, repeated
candidates change nothing. Reading the store keeps, per key, the candidate with
the latest ``fetched_at`` (ties to the larger ``response_id``), so arrival order
does not matter: an old response that lands late never replaces a newer version.

Compaction keeps reads bounded as the log grows. Every few batches the current
table is written as a snapshot ``<store>/base/upto=<id>/attempt=<uuid>``, and a row
``(upto, attempt)`` is appended to ``<store>/base_pointer`` once the snapshot is
complete. A read merges the newest snapshot with the log batches after it only;
the batch id is a partition column, so older batches are pruned, not scanned.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.operators.latest import ORDER, latest_per_key
from crashlens.sources.landed import read_or_empty

POINTER_DDL = "upto bigint, attempt string"


def log_path(store: str) -> str:
    return f"{store}/log"


def quarantine_path(store: str) -> str:
    return f"{store}/quarantine"


def base_path(store: str) -> str:
    return f"{store}/base"


def pointer_path(store: str) -> str:
    return f"{store}/base_pointer"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Append one micro-batch's rows under its batch id, in a folder of this attempt's own."""
    df.write.mode("append").parquet(f"{folder}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def batch_candidates(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One candidate per key within a batch, keeping the ordering columns for the later merge."""
    return latest_per_key(rows, keys, values, keep_order=True)


def _columns(ddl: str) -> list[str]:
    return [part.split()[0] for part in ddl.split(",")]


def latest_snapshot(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """``(upto, attempt)`` of the newest complete snapshot, if any (the pointer table is tiny)."""
    pointer = read_or_empty(spark, pointer_path(store), POINTER_DDL)
    row = pointer.orderBy(F.desc("upto"), F.asc("attempt")).first()
    return (int(row.upto), row.attempt) if row else None


def candidates(spark: SparkSession, store: str, ddl: str) -> DataFrame:
    """Every candidate the current table depends on: the newest snapshot and the batches after it.

    ``batch_id`` is the batch of each candidate, or the last batch of the snapshot that it comes from.
    """
    columns = [*_columns(ddl), "batch_id"]
    log = read_or_empty(spark, log_path(store), f"{ddl}, batch_id bigint, attempt string").select(*columns)
    snapshot = latest_snapshot(spark, store)
    if snapshot is None:
        return log
    upto, attempt = snapshot
    base = spark.read.schema(ddl).parquet(f"{base_path(store)}/upto={upto}/attempt={attempt}")
    return base.withColumn("batch_id", F.lit(upto)).select(*columns).unionByName(log.where(F.col("batch_id") > upto))


def merged(spark: SparkSession, store: str, keys: Sequence[str], values: Sequence[str],
           ddl: str) -> DataFrame:
    """The current table: the latest candidate of every key."""
    return latest_per_key(candidates(spark, store, ddl), keys, values)


def batch_changes(spark: SparkSession, store: str, keys: Sequence[str], values: Sequence[str], ddl: str,
                  batch_id: int) -> tuple[int, int, int]:
    """How many keys a batch inserted, how many earlier rows it changed, and the number of rows after it.

    A row changed if any value differs, NULL being equal to NULL; a repeated or outdated fetch changes nothing.
    """
    best = F.struct(*ORDER, F.struct(*values).alias("row"))
    versions = candidates(spark, store, ddl).where(F.col("batch_id") <= batch_id).groupBy(*keys).agg(
        F.max(F.when(F.col("batch_id") < batch_id, best)).alias("before"), F.max(best).alias("after"))
    known = F.col("before").isNotNull()
    counts = versions.agg(F.count_if(~known), F.count_if(known & ~F.col("before.row").eqNullSafe(F.col("after.row"))), F.count("*"))
    return tuple(counts.first())


def compact(spark: SparkSession, store: str, keys: Sequence[str], values: Sequence[str],
            ddl: str, upto: int) -> None:
    """Write the current table (as of batch ``upto``) as a snapshot, then publish it."""
    attempt = uuid.uuid4().hex
    current = latest_per_key(candidates(spark, store, ddl), keys, values, keep_order=True)
    current.write.mode("append").parquet(f"{base_path(store)}/upto={upto}/attempt={attempt}")
    spark.createDataFrame([(upto, attempt)], POINTER_DDL).coalesce(1).write.mode(
        "append").parquet(pointer_path(store))


def start(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str,
          every: str | None = None) -> StreamingQuery:
    """Start the upsert. With ``every`` (e.g. ``"1 minute"``) it keeps running and takes new
    landings at that interval; without, it processes what has landed so far and stops.
    Progress is kept in ``checkpoint``; starting again resumes after the last finished batch.
    """
    writer = (stream.writeStream.foreachBatch(handle_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything landed so far, then stop."""
    start(stream, handle_batch, checkpoint).awaitTermination()


def candidate_ddl(keys_ddl: str, values_ddl: str) -> str:
    order_ddl = ", ".join(f"{c} {t}" for c, t in zip(ORDER, ("timestamp", "bigint")))
    return f"{keys_ddl}, {order_ddl}, {values_ddl}"


def quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Rejected responses recorded by the stream, once per (source, response_id)."""
    rows = read_or_empty(spark, quarantine_path(store),
                         "source string, response_id bigint, status int, reason string")
    return rows.dropDuplicates(["source", "response_id"])

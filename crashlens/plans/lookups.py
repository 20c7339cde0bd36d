"""The lookup loop: ask for the date of every pending case, land each answer once, and store the dates released.

A round belongs to a store folder, which holds

* ``journal``: which rounds were started, with the folder of their requests, and which are done;
* ``requests``: the cases that each round asks for, fixed when it starts;
* ``detail_payloads``: the ledger of landed answers, each with a response id of its own;
* ``case_dates``: the dates that rounds have added to the landed case-date table.

Answers land in steps of a bounded number of requests. A round started again after a stop goes on with the requests that have no
landed answer, so at most one step is asked twice. The next round asks only for cases that are still without a date.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.operators import enrich
from crashlens.operators.flatten import case_date_parts, is_released
from crashlens.plans.inputs import Inputs
from crashlens.sources import lookup, responses
from crashlens.sources.landed import read_or_empty

KEYS = ["state_case", "case_year", "state_code"]
JOURNAL = "round int, event string, attempt string"
REQUESTS = "state_case string, case_year int, state_code int"
ANSWERS = f"{S.LANDED_DDL['detail_payloads']}, round int"
#: Takes requests (KEYS and url) and returns their answers (KEYS, fetched_at, status, body).
Ask = Callable[[DataFrame], DataFrame]
#: One request every 3 seconds, each given up after 30.
ask_service: Ask = partial(lookup.bulk_lookup, keys=KEYS, interval_s=3.0, timeout_s=30.0, tasks=4)


def landed_answers(spark: SparkSession, store: str) -> DataFrame:
    """Every answer landed so far, as rows of ``detail_payloads`` with the round that asked."""
    return read_or_empty(spark, f"{store}/detail_payloads", ANSWERS)


def known_case_dates(spark: SparkSession, case_cache: DataFrame, store: str) -> DataFrame:
    """The case-date table: the landed one and what rounds have added."""
    return case_cache.unionByName(read_or_empty(spark, f"{store}/case_dates", S.CASE_SPECIFICS_TABLE))


def _note(spark: SparkSession, store: str, number: int, event: str, attempt: str = "") -> None:
    spark.createDataFrame([(number, event, attempt)], JOURNAL).coalesce(1).write.mode("append").parquet(f"{store}/journal")


def _current_round(spark: SparkSession, store: str, pending: DataFrame) -> tuple[int, DataFrame]:
    """The number and requests of the unfinished round, or of a new one for all pending cases."""
    journal = read_or_empty(spark, f"{store}/journal", JOURNAL)
    number = journal.where("event = 'done'").agg(F.coalesce(F.max("round"), F.lit(0)) + 1).first()[0]
    started = journal.where((F.col("round") == number) & (F.col("event") == "started")).orderBy("attempt").first()
    attempt = started.attempt if started else uuid.uuid4().hex
    path = f"{store}/requests/{attempt}"
    if not started:
        pending.select("state_case", F.col("year").alias("case_year"), "state_code").write.parquet(path)
        _note(spark, store, number, "started", attempt)
    return number, spark.read.schema(REQUESTS).parquet(path)


def _land(spark: SparkSession, store: str, number: int, requests: DataFrame, ask: Ask, step: int) -> None:
    """Ask for every request of a round without a landed answer, at most about ``step`` at a time."""
    answered = landed_answers(spark, store).where(F.col("round") == number).select("state_case")
    path = f"{store}/requests/{uuid.uuid4().hex}"  # stored, as answers landed below would change it
    requests.join(answered, "state_case", "left_anti").withColumn("url", lookup.case_detail_url()).write.parquet(path)
    left = spark.read.parquet(path)
    steps = math.ceil(left.count() / step)
    for at in range(steps):
        last = landed_answers(spark, store).agg(F.coalesce(F.max("response_id"), F.lit(0))).first()[0]
        answers = ask(left.where(F.pmod(F.xxhash64("state_case"), F.lit(steps)) == at))
        answers.select((F.monotonically_increasing_id() + last + 1).alias("response_id"), *KEYS, "fetched_at", "status", "body",
                       F.lit(number).alias("round")).write.mode("append").parquet(f"{store}/detail_payloads")


def run_round(spark: SparkSession, crashes: DataFrame, case_cache: DataFrame, store: str, ask: Ask = ask_service,
              step: int = 400) -> DataFrame:
    """Finish the round that a stop left open, or run a new one; return its requests with what came of them.

    ``year``, ``month`` and ``day`` are the date released, NULL when the answer was rejected or holds none. Such cases stay pending.
    """
    store = store.rstrip("/")
    number, requests = _current_round(spark, store, enrich.pending_cases(crashes, known_case_dates(spark, case_cache, store)))
    _land(spark, store, number, requests, ask, step)
    answers = responses.classify_detail(landed_answers(spark, store).where(F.col("round") == number))
    released = F.col("reject_reason").isNull() & is_released()
    found = answers.select(*KEYS, "status", released.alias("released"),
                           *[F.when(released, part).alias(name) for name, part in zip(("year", "month", "day"), case_date_parts())])
    known = known_case_dates(spark, case_cache, store).select("state_case").dropna()
    found.where("released").select("state_case", "year", "month", "day").join(known, "state_case", "left_anti").write.mode(
        "append").parquet(f"{store}/case_dates")
    _note(spark, store, number, "done")
    return found.drop("released")


def lookup_round(spark: SparkSession, folder: str, store: str, ask: Ask = ask_service, step: int = 400) -> DataFrame:
    """Run one round for the pending cases of the landed tables under ``folder``."""
    i = Inputs(spark, folder)
    return run_round(spark, i.crashes, i.case_cache, store, ask, step)

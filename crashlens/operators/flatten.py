"""Flattening of accepted responses into typed rows.

Each operator takes the output of the matching ``classify_*`` restricted to
accepted responses. With ``distinct_responses`` a response landed more than once
counts once: the copies are collapsed on ``response_id`` after the body has been
parsed and pruned, so the shuffle moves parsed fields rather than raw bodies, and
partial aggregation drops copies that sit in the same input split before any
data moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.values import as_double, as_int, as_integer_text, date_from_text, date_text, two_digit
from crashlens.operators.latest import latest_per_key


def _once(df: DataFrame, distinct_responses: bool) -> DataFrame:
    return df.dropDuplicates(["response_id"]) if distinct_responses else df


def weather_flatten(accepted: DataFrame, distinct_responses: bool = True) -> DataFrame:
    """One row per response and position of the daily arrays.

    ``latitude``/``longitude`` come from the body (the service's grid point), the
    request keys from the landed row. Elements that are null, NaN or not numbers
    become NULL; a time that is not a ``YYYY-MM-DD`` date gives a NULL date.
    """
    daily = F.col("parsed.daily")
    arrays = {f"a{i}": daily[name] for i, (name, _) in enumerate(S.WEATHER_ARRAYS)}
    compact = _once(accepted.select(
        "response_id", "area_id", "fetched_at",
        as_double(F.col("parsed.latitude")).alias("latitude"),
        as_double(F.col("parsed.longitude")).alias("longitude"),
        F.arrays_zip(*[c.alias(k) for k, c in arrays.items()]).alias("days"),
    ), distinct_responses)
    rows = compact.select("response_id", "area_id", "fetched_at", "latitude", "longitude",
                          F.explode("days").alias("d"))
    out = {"date": F.try_to_date(F.col("d.a0"), "yyyy-MM-dd")}
    for i, (_, column) in enumerate(S.WEATHER_ARRAYS[1:], start=1):
        out[column] = as_double(F.col(f"d.a{i}"))
    return rows.select("response_id", "area_id", "fetched_at", out["date"].alias("date"),
                       "latitude", "longitude",
                       *[out[c].alias(c) for c in S.WEATHER_MEASURES])


def crashes_normalize(accepted: DataFrame, distinct_responses: bool = True) -> DataFrame:
    """One typed crash row per record of the first inner list of ``Results``.

    Later inner lists are ignored. The five dropped fields are never selected and
    the other ten are renamed; numbers given as JSON text or as JSON numbers give
    the same value, and text fields are kept exactly as sent.
    """
    compact = _once(accepted.select(
        "response_id", "state_code", "county_code", "fetched_at",
        F.col("parsed.records").alias("records")), distinct_responses)
    parsed = compact.select("response_id", "state_code", "county_code", "fetched_at",
                            F.explode("records").alias("r"))
    r = {name: F.col(f"r.{name}") for name in S.CRASH_RENAMES}
    return parsed.select(
        "response_id", "state_code", "county_code", "fetched_at",
        as_integer_text(r["ST_CASE"]).alias("state_case"),
        r["CITYNAME"].alias("city"),
        r["COUNTYNAME"].alias("county"),
        as_int(r["CaseYear"]).alias("year"),
        as_int(r["FATALS"]).alias("fatals"),
        as_double(r["LATITUDE"]).alias("latitude"),
        as_double(r["LONGITUD"]).alias("longitude"),
        r["STATENAME"].alias("state"),
        as_int(r["TOTALVEHICLES"]).alias("vehicles"),
        r["TWAY_ID"].alias("road_occurred"),
    )


def is_released() -> Column:
    """Whether an accepted detail response holds the date of its case."""
    return F.coalesce(as_int(F.col("parsed.Count")) == 1, F.lit(False))


def case_date_parts() -> list[Column]:
    """``year``, ``month`` and ``day`` of a released case."""
    result_set = F.get(F.get(F.col("parsed.Results"), 0), 0)["CrashResultSet"]
    return [as_int(result_set["YEAR"]).alias("year"), two_digit(result_set["MONTH"]).alias("month"),
            two_digit(result_set["DAY"]).alias("day")]


def case_dates_extract(accepted: DataFrame, distinct_responses: bool = True,
                       more: dict[str, Column] | None = None) -> DataFrame:
    """The released date of each detail response whose ``Count`` is exactly 1.

    ``state_case`` and ``case_year`` are the request keys; ``year``, ``month`` and
    ``day`` come from the first result set, month and day written with two digits.
    ``more`` adds columns.
    """
    rows = accepted.where(is_released()).select(
        "response_id", "state_case", "case_year", "fetched_at", *case_date_parts(),
        *[column.alias(name) for name, column in (more or {}).items()],
    )
    return _once(rows, distinct_responses)


def released_cases(accepted: DataFrame) -> DataFrame:
    """Like case_dates_extract, with the weather reported at the scene and the injury severity of every person.

    ``accepted`` has bodies of the shape ``SCENE_BODY``. Copies of a response stay.
    """
    scene = F.get(F.get(F.col("parsed.Results"), 0), 0)["CrashResultSet"]
    persons = F.flatten(F.transform(F.from_json(scene["Vehicles"], S.VEHICLES), lambda v: F.coalesce(v["Persons"], F.array())))
    return case_dates_extract(accepted, False, {
        "reported_weather": scene["WEATHERNAME"], "injuries": F.transform(persons, lambda p: p["INJ_SEVNAME"])})


def crash_persons(accepted: DataFrame) -> DataFrame:
    """One row per person in a released crash, with the vehicle and the time of the crash.

    ``accepted`` has bodies of the shape ``PERSONS_BODY``. The latest released answer of a case counts. A vehicle
    without persons keeps one row with NULL person columns; a case without vehicles has none. Codes for unknown values
    stay as given.
    """
    scene = F.get(F.get(F.col("parsed.Results"), 0), 0)["CrashResultSet"]
    vehicles = F.transform(F.from_json(scene["Vehicles"], "array<string>"), lambda v: F.from_json(v, S.VEHICLE))
    cases = case_dates_extract(accepted, False, {"hour": as_int(scene["HOUR"]), "vehicles": vehicles})
    latest = latest_per_key(cases, ["state_case", "case_year"], ["year", "month", "day", "hour", "vehicles"])
    present = F.filter("v.Persons", lambda p: p.isNotNull())
    return latest.select("*", F.explode("vehicles").alias("v")).where("v is not null").select(
        "*", F.explode_outer(present).alias("p")).select(
        "state_case", "case_year", date_from_text(date_text(F.col("year"), F.col("month"), F.col("day"))).alias("date"), "hour",
        as_int(F.col("v.VEH_NO")).alias("vehicle_no"), F.col("v.MAKENAME").alias("make"),
        as_int(F.col("v.MOD_YEAR")).alias("model_year"), as_int(F.col("p.PER_NO")).alias("person_no"),
        as_int(F.col("p.AGE")).alias("age"), F.col("p.SEX").alias("sex"), F.col("p.INJ_SEVNAME").alias("injury_severity"),
        F.col("p.SEAT_POSNAME").alias("seat"))


def ozone_flatten(accepted: DataFrame, distinct_responses: bool = True) -> DataFrame:
    """One daily reading per element of ``results``, dated by the local start of its period.

    The date is the first ten characters of the local timestamp, so the reading
    keeps the sensor's own calendar day whatever the session time zone.
    """
    compact = _once(accepted.select("response_id", "sensor_id", "page", "fetched_at",
                                    F.col("parsed.results").alias("results")),
                    distinct_responses)
    rows = compact.select("response_id", "sensor_id", "page", "fetched_at",
                          F.explode("results").alias("x"))
    local = F.col("x.period.datetime_from.local")
    return rows.select(
        "response_id", "sensor_id", "page", "fetched_at",
        F.try_to_date(F.substring(local, 1, 10), "yyyy-MM-dd").alias("datetime"),
        as_double(F.col("x.value")).alias("mean_values"),
        as_double(F.col("x.summary.min")).alias("minimum_value"),
        as_double(F.col("x.summary.max")).alias("maximum_value"),
        F.col("x.parameter.name").alias("name"),
        F.col("x.parameter.units").alias("units"),
    )

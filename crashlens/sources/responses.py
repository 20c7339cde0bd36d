"""Validation of landed service responses.

Every landed response is either *accepted* (it reaches flattening) or *rejected*
with a short reason (it goes to quarantine). A response is rejected when its HTTP
status is not 200, when its body is not one JSON object, or when the body lacks
what the source needs:

* weather: no ``error`` member, a ``daily`` member, and the six daily arrays all
  present with one length;
* crash list: a ``Results`` array;
* case detail: a ``Count`` member (Count 0 or 2 is a valid, unreleased answer);
* sensor page: a ``results`` array.

Each ``classify_*`` returns its input with two more columns: ``parsed``, the body
parsed into the pruned shape of ``crashlens.schemas``, and ``reject_reason``,
NULL for an accepted response.

The body is parsed exactly once. The parse is the output of a one-element
generator, which Catalyst never inlines into later filters: were it an ordinary
projection, the filter that keeps accepted responses would be pushed below it
with the parse copied into its condition, and every body would be parsed twice.
Only a body that does not fit its shape is parsed again, loosely, to tell what is
wrong with it or to save what can be used.

Spark's reader stops after the first JSON value, so text after it would go
unnoticed. Bodies are therefore parsed inside an envelope, ``{"b": [<body>],
"whole": 1}``: only a body that is exactly one value gives one element in ``b`` and
leaves ``whole`` readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schemas as S

_MALFORMED = "_malformed"
_MEMBERS = T.MapType(T.StringType(), T.StringType())


def _enveloped(shape: T.DataType) -> Column:
    """The body parsed as ``shape`` inside its envelope."""
    envelope = T.StructType([T.StructField("b", T.ArrayType(shape)), T.StructField("whole", T.StringType()),
                             T.StructField(_MALFORMED, T.StringType())])
    text = F.concat(F.lit('{"b":['), F.col("body"), F.lit('],"whole":1}'))
    return F.from_json(text, envelope, {"columnNameOfCorruptRecord": _MALFORMED, "mode": "PERMISSIVE"})


def _opened(parse: Column) -> Column:
    """The body in a parsed envelope; NULL if it is not one value of the expected shape."""
    sound = parse[_MALFORMED].isNull() & (parse["whole"] == "1") & (F.size(parse["b"]) == 1)
    return F.when(sound, F.get(parse["b"], 0))


def _parsed_once(payloads: DataFrame, shape: T.StructType) -> tuple[DataFrame, Column, Column]:
    """``payloads`` with the body parsed once (see the module notes), the body, and whether it has its shape."""
    out = payloads.select("*", F.explode(F.array(_enveloped(shape))).alias("_typed"))
    parsed = _opened(F.col("_typed"))
    return out, parsed, parsed.isNotNull()


def _parsed_again(typed_ok: Column, shape: T.DataType) -> Column:
    """The body in a looser shape, only for bodies that do not have their own."""
    return F.when(~typed_ok, _opened(_enveloped(shape)))


def _null_member(value: Column, name: str) -> Column:
    """Whether the body has the member ``name`` with the value null, which a typed parse cannot tell from no member."""
    members = F.from_json(F.col("body"), _MEMBERS)
    return F.when(value.isNull() & F.col("body").contains(f'"{name}"'), F.map_contains_key(members, name)).otherwise(False)


def _status_reason(status: Column) -> Column:
    return F.when(status.isNull() | (status != 200),
                  F.concat(F.lit("http status "), F.coalesce(status.cast("string"), F.lit("missing"))))


# Reject reasons: a fixed vocabulary, so that quarantine tables compare across runs.
_NOT_OBJECT = "body is not one JSON object"
_ARRAY_MISSING = "a daily array is missing"


def classify_weather(payloads: DataFrame) -> DataFrame:
    payloads, parsed, typed_ok = _parsed_once(payloads, S.WEATHER_BODY)
    members = _parsed_again(typed_ok, _MEMBERS)
    daily = parsed["daily"]
    arrays = [daily[name] for name, _ in S.WEATHER_ARRAYS]
    missing = reduce(lambda a, b: a | b, [a.isNull() for a in arrays])
    sizes = [F.size(a) for a in arrays]
    unequal = reduce(lambda a, b: a | b, [s != sizes[0] for s in sizes[1:]])
    reason = (
        _status_reason(F.col("status"))
        .when(~typed_ok & members.isNull(), F.lit(_NOT_OBJECT))
        .when(~typed_ok & F.map_contains_key(members, "error"), F.lit("service error"))
        .when(~typed_ok & ~F.map_contains_key(members, "daily"), F.lit("no daily member"))
        .when(~typed_ok, F.lit(_ARRAY_MISSING))
        .when(parsed["error"].isNotNull() | _null_member(parsed["error"], "error"), F.lit("service error"))
        .when(daily.isNull(), F.lit("no daily member"))
        .when(missing, F.lit(_ARRAY_MISSING))
        .when(unequal, F.lit("daily arrays differ in length"))
    )
    return payloads.withColumns({"parsed": parsed, "reject_reason": reason}).drop("_typed")


def _raw_elements(typed_ok: Column, name: str) -> Column:
    """The elements of the array ``name`` as raw JSON, for bodies that do not have their shape; NULL if it is no array."""
    shape = T.StructType([T.StructField(name, T.ArrayType(T.StringType()))])
    return _parsed_again(typed_ok, shape)[name]


def classify_crash(payloads: DataFrame) -> DataFrame:
    """``parsed.records`` holds the typed records of the first inner list of ``Results``."""
    payloads, parsed, typed_ok = _parsed_once(payloads, S.CRASH_BODY)
    # Loose path, for bodies whose later lists hold junk: read the first list as records,
    # or record by record if it holds other values.
    lists = _raw_elements(typed_ok, "Results")
    first = F.get(lists, 0)
    loose = F.coalesce(F.from_json(first, T.ArrayType(S.CRASH_RECORD)),
                       F.transform(F.from_json(first, T.ArrayType(T.StringType())),
                                   lambda x: F.from_json(x, S.CRASH_RECORD)))
    records = F.when(typed_ok, F.get(parsed["Results"], 0)).otherwise(loose)
    reason = (
        _status_reason(F.col("status"))
        .when(~typed_ok & _parsed_again(typed_ok, _MEMBERS).isNull(), F.lit(_NOT_OBJECT))
        .when(parsed["Results"].isNull() & lists.isNull(), F.lit("no Results array"))
    )
    safe = F.struct(records.alias("records"))
    return payloads.withColumns({"parsed": safe, "reject_reason": reason}).drop("_typed")


def classify_detail(payloads: DataFrame, shape: T.StructType = S.DETAIL_BODY) -> DataFrame:
    payloads, parsed, typed_ok = _parsed_once(payloads, shape)
    members = _parsed_again(typed_ok, _MEMBERS)
    count = F.when(typed_ok, parsed["Count"]).otherwise(F.try_element_at(members, F.lit("Count")))
    reason = (
        _status_reason(F.col("status"))
        .when(~typed_ok & members.isNull(), F.lit(_NOT_OBJECT))
        .when(count.isNull() & ~_null_member(count, "Count"), F.lit("no Count member"))
    )
    # A body whose results have an unexpected shape keeps its Count but no results.
    safe = F.when(typed_ok, parsed).otherwise(
        F.struct(count.alias("Count"), F.lit(None).cast(shape["Results"].dataType).alias("Results")))
    return payloads.withColumns({"parsed": safe, "reject_reason": reason}).drop("_typed")


def classify_sensor(payloads: DataFrame) -> DataFrame:
    payloads, parsed, typed_ok = _parsed_once(payloads, S.SENSOR_BODY)
    # Elements of an unexpected shape: parse them one by one, so that an odd element
    # gives a row of NULLs instead of spoiling the whole page.
    element = S.SENSOR_BODY["results"].dataType.elementType
    loose = F.transform(_raw_elements(typed_ok, "results"), lambda x: F.from_json(x, element))
    results = F.when(typed_ok, parsed["results"]).otherwise(loose)
    reason = (
        _status_reason(F.col("status"))
        .when(~typed_ok & _parsed_again(typed_ok, _MEMBERS).isNull(), F.lit(_NOT_OBJECT))
        .when(results.isNull(), F.lit("no results array"))
    )
    safe = F.struct(results.alias("results"))
    return payloads.withColumns({"parsed": safe, "reject_reason": reason}).drop("_typed")


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNull())


def rejects(classified: DataFrame, source: str) -> DataFrame:
    """Rejected responses of one source, one row per response id (landed copies count once)."""
    return (classified.where(F.col("reject_reason").isNotNull())
            .select(F.lit(source).alias("source"), "response_id", "status",
                    F.col("reject_reason").alias("reason"))
            .dropDuplicates(["response_id"]))


def response_rejects(classified: dict[str, DataFrame]) -> DataFrame:
    """The quarantine table over all sources: ``source, response_id, status, reason``."""
    frames = [rejects(df, source) for source, df in classified.items()]
    return reduce(DataFrame.unionByName, frames)

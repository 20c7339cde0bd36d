"""Schemas of the landed inputs, the parsed payload shapes and the stored tables.

Payload leaves are read as strings: services send the same field as JSON text in
one response and as a JSON number in another, and a string field accepts both
(a number keeps its literal text). Columns are typed afterwards with ``try_cast``.
Only the fields a job reads are declared, so the JSON reader skips the rest.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


# Daily weather arrays in the service's order, with the stored column each becomes.
WEATHER_ARRAYS = [
    ("time", "date"),
    ("temperature_2m_max", "temp_max_F"),
    ("temperature_2m_min", "temp_min_F"),
    ("precipitation_sum", "precip_sum"),
    ("rain_sum", "rain_sum"),
    ("snowfall_sum", "snowfall_sum"),
]
WEATHER_MEASURES = ["temp_max_F", "temp_min_F", "precip_sum", "rain_sum", "snowfall_sum"]

WEATHER_BODY = T.StructType([
    T.StructField("latitude", S),
    T.StructField("longitude", S),
    T.StructField("error", S),
    T.StructField("reason", S),
    T.StructField("daily", T.StructType(
        [T.StructField(name, T.ArrayType(S)) for name, _ in WEATHER_ARRAYS])),
])

CRASH_RECORD_FIELDS = [
    "CITY", "CITYNAME", "COUNTY", "COUNTYNAME", "CaseYear", "FATALS", "LATITUDE",
    "LONGITUD", "STATE", "STATENAME", "ST_CASE", "TOTALVEHICLES", "TWAY_ID",
    "TWAY_ID2", "VE_FORMS",
]
CRASH_RECORD = _struct(*CRASH_RECORD_FIELDS)

# Crash list: all inner lists parsed as records in one pass. A body whose later lists
# hold something other than records fails this shape and is parsed again loosely
# (see ``sources.responses.classify_crash``), so junk there cannot spoil the response.
CRASH_BODY = T.StructType([
    T.StructField("Results", T.ArrayType(T.ArrayType(CRASH_RECORD))),
])

# Rename map of the crash record fields that are kept; CITY, COUNTY, STATE, TWAY_ID2 and
# VE_FORMS are dropped.
CRASH_RENAMES = {
    "CITYNAME": "city",
    "COUNTYNAME": "county",
    "CaseYear": "year",
    "FATALS": "fatals",
    "LATITUDE": "latitude",
    "LONGITUD": "longitude",
    "STATENAME": "state",
    "ST_CASE": "state_case",
    "TOTALVEHICLES": "vehicles",
    "TWAY_ID": "road_occurred",
}


def _detail_body(*fields: str) -> T.StructType:
    return T.StructType([
        T.StructField("Count", S),
        T.StructField("Results", T.ArrayType(T.ArrayType(T.StructType([
            T.StructField("CrashResultSet", _struct(*fields)),
        ])))),
        ])


DETAIL_BODY = _detail_body("YEAR", "MONTH", "DAY")
# With the weather at the scene and the vehicles, whose JSON text is parsed apart so that an odd
# vehicle cannot spoil the case.
SCENE_BODY = _detail_body("YEAR", "MONTH", "DAY", "WEATHERNAME", "Vehicles")
VEHICLES = "array<struct<Persons: array<struct<INJ_SEVNAME: string>>>>"
# With the hour and the vehicles, each of them parsed apart.
PERSONS_BODY = _detail_body("YEAR", "MONTH", "DAY", "HOUR", "Vehicles")
VEHICLE = ("struct<VEH_NO: string, MAKENAME: string, MOD_YEAR: string, Persons: array<struct<"
           "PER_NO: string, AGE: string, SEX: string, INJ_SEVNAME: string, SEAT_POSNAME: string>>>")

SENSOR_BODY = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("value", S),
        T.StructField("parameter", _struct("name", "units")),
        T.StructField("period", T.StructType([
            T.StructField("datetime_from", _struct("local")),
        ])),
        T.StructField("summary", _struct("min", "max")),
    ]))),
])

# Stored tables (the four tables the reports read), as DDL strings.
WEATHER_TABLE = (
    "area_id bigint, date date, latitude double, longitude double, temp_max_F double, "
    "temp_min_F double, precip_sum double, rain_sum double, snowfall_sum double")
CRASHES_TABLE = (
    "state_case string, year int, area_id bigint, state_code int, county_code int, "
    "city string, county string, fatals int, latitude double, longitude double, "
    "state string, vehicles int, road_occurred string")
CASE_SPECIFICS_TABLE = "state_case string, year int, month string, day string"
OZONE_TABLE = (
    "sensor_id bigint, datetime date, mean_values double, minimum_value double, "
    "maximum_value double, name string, units string")

# Landed inputs: the columns each job may read.
LANDED_COLUMNS = {
    "weather_payloads": ["response_id", "area_id", "latitude", "longitude", "start_date",
                         "end_date", "fetched_at", "status", "body"],
    "crash_payloads": ["response_id", "state_code", "county_code", "from_year", "to_year",
                       "fetched_at", "status", "body"],
    "detail_payloads": ["response_id", "state_case", "case_year", "state_code",
                        "fetched_at", "status", "body"],
    "sensor_pages": ["response_id", "sensor_id", "page", "page_limit", "fetched_at",
                     "status", "body"],
    "case_cache": ["state_case", "year", "month", "day"],
    "areas": ["area_id", "state_code", "county_code", "area_name", "latitude", "longitude",
              "timezone", "sensor_id"],
    "air_sensors": ["sensor_id", "location_name", "latitude", "longitude", "parameter",
                    "units", "first_day", "last_day"],
}

LANDED_DDL = {
    "weather_payloads": (
        "response_id bigint, area_id bigint, latitude double, longitude double, "
        "start_date string, end_date string, fetched_at timestamp, status int, body string"),
    "crash_payloads": (
        "response_id bigint, state_code int, county_code int, from_year int, to_year int, "
        "fetched_at timestamp, status int, body string"),
    "detail_payloads": (
        "response_id bigint, state_case string, case_year int, state_code int, "
        "fetched_at timestamp, status int, body string"),
    "sensor_pages": (
        "response_id bigint, sensor_id bigint, page int, page_limit int, "
        "fetched_at timestamp, status int, body string"),
    "case_cache": CASE_SPECIFICS_TABLE,
    "areas": (
        "area_id bigint, state_code int, county_code int, area_name string, "
        "latitude double, longitude double, timezone string, sensor_id bigint"),
    "air_sensors": (
        "sensor_id bigint, location_name string, latitude double, longitude double, "
        "parameter string, units string, first_day date, last_day date"),
}

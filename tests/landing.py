"""Writing small hand-built landed tables for tests."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TS = pa.timestamp("us", tz="UTC")
SCHEMAS = {
    "weather_payloads": pa.schema([("response_id", pa.int64()), ("area_id", pa.int64()),
                                   ("latitude", pa.float64()), ("longitude", pa.float64()),
                                   ("start_date", pa.string()), ("end_date", pa.string()),
                                   ("fetched_at", TS), ("status", pa.int32()), ("body", pa.string())]),
    "crash_payloads": pa.schema([("response_id", pa.int64()), ("state_code", pa.int32()),
                                 ("county_code", pa.int32()), ("from_year", pa.int32()),
                                 ("to_year", pa.int32()), ("fetched_at", TS), ("status", pa.int32()),
                                 ("body", pa.string())]),
    "detail_payloads": pa.schema([("response_id", pa.int64()), ("state_case", pa.string()),
                                  ("case_year", pa.int32()), ("state_code", pa.int32()),
                                  ("fetched_at", TS), ("status", pa.int32()), ("body", pa.string())]),
    "sensor_pages": pa.schema([("response_id", pa.int64()), ("sensor_id", pa.int64()),
                               ("page", pa.int32()), ("page_limit", pa.int32()), ("fetched_at", TS),
                               ("status", pa.int32()), ("body", pa.string())]),
    "case_cache": pa.schema([("state_case", pa.string()), ("year", pa.int32()),
                             ("month", pa.string()), ("day", pa.string())]),
    "areas": pa.schema([("area_id", pa.int64()), ("state_code", pa.int32()),
                        ("county_code", pa.int32()), ("area_name", pa.string()),
                        ("latitude", pa.float64()), ("longitude", pa.float64()),
                        ("timezone", pa.string()), ("sensor_id", pa.int64())]),
    "air_sensors": pa.schema([("sensor_id", pa.int64()), ("location_name", pa.string()),
                              ("latitude", pa.float64()), ("longitude", pa.float64()),
                              ("parameter", pa.string()), ("units", pa.string()),
                              ("first_day", pa.date32()), ("last_day", pa.date32())]),
}


def at(day: int, hour: int = 12) -> dt.datetime:
    """A fetch time in 2024 (day of January, may exceed 31 to run into February)."""
    return dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1)


def body(obj) -> str:
    return json.dumps(obj)


def write_table(folder: str, name: str, rows: list[dict], file_name: str | None = None) -> None:
    """Write ``rows`` as the landed table ``name`` (or as one more file of a folder-shaped table)."""
    schema = SCHEMAS[name]
    table = pa.Table.from_pylist(rows, schema=schema)
    if file_name is None:
        pq.write_table(table, f"{folder}/{name}.parquet")
    else:
        Path(f"{folder}/{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, f"{folder}/{name}.parquet/{file_name}")


def write_all(folder: str, tables: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return folder

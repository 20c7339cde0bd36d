"""Reading landed tables.

Landed inputs live under one folder, one Parquet dataset per source, named
``<folder>/<name>.parquet`` (a single file or a folder of part files). Reads are
column-pruned to what the library uses, so the Parquet scan never loads more.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from crashlens.schemas import LANDED_COLUMNS, LANDED_DDL


def landed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema, keeping only the columns read."""
    path = landed_path(folder, name)
    return spark.read.schema(LANDED_DDL[name]).parquet(path).select(*LANDED_COLUMNS[name])


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Scan a stored table, or return an empty frame of the same shape if it does not exist."""
    try:
        df = spark.read.schema(ddl).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], ddl)
    names = [f.split()[0] for f in ddl.split(",")]
    return df.select(*names)


def read_landed_stream(spark: SparkSession, folder: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of one landed source.

    Files added to the source later are picked up by the next micro-batch. A
    source stored as a single file is watched through its folder with a
    file-name filter, since a stream source must name a folder.
    """
    path = landed_path(folder, name)
    reader = spark.readStream.schema(LANDED_DDL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path).select(*LANDED_COLUMNS[name])

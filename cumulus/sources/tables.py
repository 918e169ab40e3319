"""Named Parquet tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``: a folder of files, or a single file.

    A streaming file source watches a folder; a table stored as one file is
    read by watching its folder with a filter that admits only that file.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if ("://" not in path or path.startswith("file:")) and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path.rstrip("/")))
    return reader.parquet(path)

"""Readers for the landed tables.

A table is one Parquet dataset named after it inside a folder.  Reads use the
explicit schemas of :mod:`tokenflow.schemas`, so projections and filters reach
the Parquet scan and streaming reads get the same types as batch reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tokenflow.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one landed table (new files are new input)."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if os.path.isfile(path):
        # A table landed as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)
    return reader.parquet(path)


class Tables:
    """The landed tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

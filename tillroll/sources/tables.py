"""Reading the raw extracts from a folder of Parquet tables (one ``<name>.parquet`` each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def table_pattern(source_dir: str, name: str) -> str:
    """A path pattern that only the table fits. A stream reads it whether the table is one file or a
    folder of files; without a pattern, it takes folders only."""
    return os.path.join(source_dir, f"{{{name}}}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table. Filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


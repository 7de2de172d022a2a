"""Profiles of raw extracts: shape, missing values, values that only look missing,
exact repeats, a sample, city spellings and a per-dataset quality scorecard.

Each profile is one aggregation pass per dataset (conditional counts for all columns
together) whose single result row is unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import strip_ws
from tillroll.operators.common import dealt
from tillroll.schemas import RAW_DATASETS
from tillroll.sources.tables import read_table

# Text that reads as missing once surrounding white space is stripped (case matters).
HIDDEN_NULL_TEXTS = ("", "NaN", "NULL")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def _null_flag(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df.schema[name].dataType) else c.isNull()


# Whole text that strips to one of HIDDEN_NULL_TEXTS: one anchored match, which fails
# at the first character of ordinary values instead of rewriting every value.
_HIDDEN_NULL_PATTERN = r"(?U)^\s*(?:NaN|NULL)?\s*\z"


def _hidden_flag(df: DataFrame, name: str) -> Column:
    """Whether a value looks missing without being null. Only text can: numbers,
    dates and booleans never print as blank, 'NaN' or 'NULL' (a float NaN already
    counts as missing)."""
    if not isinstance(df.schema[name].dataType, T.StringType):
        return F.lit(False)
    return F.coalesce(F.col(name).rlike(_HIDDEN_NULL_PATTERN), F.lit(False))


def profile_shape(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each dataset: position, name, Spark type name, and the
    dataset's row and column counts."""
    parts = []
    for name, df in datasets.items():
        meta = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"))
                         for i, f in enumerate(df.schema.fields)])
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("dataset"), F.explode(meta).alias("m"), "n_rows")
                     .select("dataset", "m.position", "m.column_name", "m.data_type", "n_rows",
                             F.lit(len(df.columns)).alias("n_cols")))
    return _union(parts)


def profile_nulls(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per column (null, or NaN in a floating column); zeros kept."""
    parts = []
    for name, df in datasets.items():
        row = df.agg(*[F.count_if(_null_flag(df, c)).alias(c) for c in df.columns])
        parts.append(row.unpivot([], row.columns, "column_name", "n_null")
                     .select(F.lit(name).alias("dataset"), "column_name", "n_null"))
    return _union(parts)


def profile_hidden_nulls(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Per column, non-null values whose text, stripped of white space, is exactly
    '', 'NaN' or 'NULL'. Only columns with such values get a row."""
    parts = []
    for name, df in datasets.items():
        row = df.agg(*[F.count_if(_hidden_flag(df, c)).alias(c) for c in df.columns])
        parts.append(row.unpivot([], row.columns, "column_name", "n_hidden")
                     .select(F.lit(name).alias("dataset"), "column_name", "n_hidden"))
    return _union(parts).filter(F.col("n_hidden") > 0)


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows (nulls equal), as a one-row frame ``n_duplicates``.
    Only the row counts of each task are gathered."""
    per_row = dealt(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"))


def profile_duplicates(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeats per dataset."""
    return _union([duplicate_count(df).select(F.lit(name).alias("dataset"), "n_duplicates")
                   for name, df in datasets.items()])


def profile_head(sales: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` sales lines in key order (every column ascending, nulls first).

    ``orderBy().limit()`` runs as a distributed top-n: each partition keeps its own
    first ``n`` and only those reach the final merge."""
    order = [F.asc_nulls_first(c) for c in sales.columns]
    head = sales.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *sales.columns)


def city_consistency(stores: DataFrame, lookup: DataFrame) -> DataFrame:
    """Store city spellings the lookup does not know, compared stripped and lower-cased."""
    norm_city = F.lower(strip_ws(F.col("city")))
    typed = stores.select(norm_city.alias("city")).filter(F.col("city").isNotNull())
    known = lookup.select(F.lower(strip_ws(F.col("rawcity"))).alias("city")).filter(
        F.col("city").isNotNull())
    return typed.subtract(known)


def quality_scorecard(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """One line per dataset: rows, exact repeats, rows whose first column is null or
    shared, missing values and hidden missing values over all columns.

    Each dataset is grouped once by all its columns; every
    figure then comes from those distinct rows and their counts, and Spark reuses the
    one shuffle for the key check.
    """
    parts = []
    for name, df in datasets.items():
        null_total = sum((F.when(_null_flag(df, c), 1).otherwise(0) for c in df.columns), F.lit(0))
        hidden_total = sum((F.when(_hidden_flag(df, c), 1).otherwise(0) for c in df.columns), F.lit(0))
        per_row = dealt(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        counts = per_row.agg(F.sum("_c").cast("bigint").alias("n_rows"),
                             F.sum(F.col("_c") - 1).cast("bigint").alias("n_duplicates"),
                             F.sum(F.col("_c") * null_total).cast("bigint").alias("n_null"),
                             F.sum(F.col("_c") * hidden_total).cast("bigint").alias("n_hidden"))
        key = df.columns[0]
        keys = (per_row.groupBy(key).agg(F.sum("_c").alias("_k"))
                .agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_k") > 1), F.col("_k"))),
                                F.lit(0)).cast("bigint").alias("n_key_problems")))
        row = _one_row(counts, keys)
        parts.append(row.select(F.lit(name).alias("dataset"),
                                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
                                    "n_rows", "n_duplicates", "n_key_problems", "n_null", "n_hidden")]))
    return _union(parts)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put side by side several one-row aggregates with distinct columns: stack them,
    each padded with nulls, and take the one non-null value per column."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


# ---- jobs over a source folder -------------------------------------------------------

def raw_datasets(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five raw extracts by table name."""
    return {n: read_table(spark, source_dir, n) for n in RAW_DATASETS}


def profile_shape_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape of every raw extract."""
    return profile_shape(raw_datasets(spark, source_dir))


def profile_nulls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values of every raw extract."""
    return profile_nulls(raw_datasets(spark, source_dir))


def profile_hidden_nulls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that look missing in every raw extract."""
    return profile_hidden_nulls(raw_datasets(spark, source_dir))


def profile_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats in every raw extract."""
    return profile_duplicates(raw_datasets(spark, source_dir))


def profile_head_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first three sales lines."""
    return profile_head(read_table(spark, source_dir, "sales_extract"))


def city_consistency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store cities the lookup does not know."""
    return city_consistency(read_table(spark, source_dir, "stores"),
                            read_table(spark, source_dir, "cities_lookup"))


def quality_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality line per raw extract."""
    return quality_scorecard(raw_datasets(spark, source_dir))

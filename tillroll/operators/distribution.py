"""Exploratory tables over the raw extracts: revenue per typed city and per month, a
revenue histogram, a kernel density curve, a quantity box plot with its outlier lines,
and the best-selling products.

These follow data-frame exploration conventions rather than SQL ones: null groups are
dropped and a sum over nothing is 0. Statistics that need a whole-column figure first
(min, max, quartiles) compute it with one aggregation whose scalar result seeds the
second, distributed pass; no column is ever gathered on the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.common import money_total, presum
from tillroll.sources.tables import read_table

HISTOGRAM_BINS = 30
KDE_POINTS = 200


def _zero_sum(col: str, alias: str):
    return F.coalesce(money_total(col, alias), F.lit(0).cast("decimal(20,2)")).alias(alias)


def revenue_by_city(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per city as typed in the store master, highest first. Every sales line
    counts once per store row with its key; null or unknown stores drop out."""
    per_store = presum(sales, ["storeid"])
    st = stores.select("storeid", "city").filter(F.col("city").isNotNull())
    return (per_store.join(st, "storeid").groupBy("city").agg(_zero_sum("_rev", "revenue"))
            .orderBy(F.desc("revenue"), F.asc("city")))


def revenue_by_month(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue per calendar month number, all years pooled; each sales line counts
    once per calendar row with its date key."""
    per_day = presum(sales, ["dateid"])
    cal = calendar.select("dateid", "month").filter(F.col("month").isNotNull())
    return (per_day.join(cal, "dateid").groupBy("month").agg(_zero_sum("_rev", "revenue"))
            .orderBy("month"))


def revenue_histogram(sales: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of sales lines in ``bins`` equal-width revenue bins from min to max.

    Bins are closed on the left, the last on both sides, and empty bins are kept. A
    constant column uses ``[x - 0.5, x + 0.5]``. The bin number is computed in whole
    cents with integer division, so a value on an edge always lands in the upper bin.
    """
    spark = sales.sparkSession
    lo, hi = sales.agg(F.min("revenue"), F.max("revenue")).first()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.filter(F.lit(False)).select(
            "bin", F.lit(0.0).alias("bin_start"), F.lit(0.0).alias("bin_end"),
            F.lit(0).cast("bigint").alias("n"))
    lo_c, hi_c = int(lo * 100), int(hi * 100)
    if lo_c == hi_c:
        lo_c, hi_c = lo_c - 50, hi_c + 50
    span = hi_c - lo_c
    cents = (F.col("revenue") * 100).cast("bigint")
    scaled = (cents - F.lit(lo_c)) * F.lit(bins)
    b = F.least(F.lit(bins), F.floor(scaled / F.lit(span)).cast("int") + 1)
    counts = (sales.filter(F.col("revenue").isNotNull()).groupBy(b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    lo_d, hi_d = lo_c / 100.0, hi_c / 100.0
    edge = lambda k: F.lit(lo_d) + k * (F.lit(hi_d) - F.lit(lo_d)) / F.lit(float(bins))
    return (grid.join(counts, "bin", "left")
            .select("bin", edge(F.col("bin") - 1).alias("bin_start"), edge(F.col("bin")).alias("bin_end"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def _kernel_sums(grid: np.ndarray, bandwidth: float):
    """Per Arrow batch of distinct values with counts, the Gaussian kernel sums at
    every grid point. Batches are small (Arrow batch size), so the grid-by-batch matrix
    stays in cache."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf["x"].to_numpy(dtype=float)
            w = pdf["w"].to_numpy(dtype=float)
            z = (grid[:, None] - x[None, :]) / bandwidth
            sums = np.exp(-0.5 * z * z) @ w
            yield pd.DataFrame({"point": np.arange(1, len(grid) + 1, dtype=np.int32), "s": sums})
    return run


def revenue_kde(sales: DataFrame, points: int = KDE_POINTS) -> DataFrame:
    """Gaussian kernel density of revenue on ``points`` evenly spaced values from min
    to max, with Scott's bandwidth ``h = s * n^(-1/5)``.

    Lines are first counted per distinct revenue, so the kernel is evaluated once per
    value, not per line. Each Arrow batch of values yields one partial sum per grid
    point (vectorized in NumPy), and the partial sums are added up by a grouped sum.
    No rows for fewer than two values or zero spread.
    """
    spark = sales.sparkSession
    vals = sales.select(F.col("revenue").cast("double").alias("x")).filter(F.col("x").isNotNull())
    n, s, lo, hi = vals.agg(F.count("x"), F.stddev_samp("x"), F.min("x"), F.max("x")).first()
    grid_df = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    if n < 2 or not s:
        return grid_df.filter(F.lit(False)).select("point", F.lit(0.0).alias("x"),
                                                   F.lit(0.0).alias("density"))
    h = s * n ** (-1 / 5)
    grid = np.linspace(lo, hi, points)
    weighted = vals.groupBy("x").agg(F.count(F.lit(1)).cast("double").alias("w"))
    partial = weighted.mapInPandas(_kernel_sums(grid, h), "point int, s double")
    norm = n * h * math.sqrt(2 * math.pi)
    step = (hi - lo) / (points - 1)
    return (partial.groupBy("point").agg(F.sum("s").alias("s"))
            .select("point", (F.lit(lo) + (F.col("point") - 1) * F.lit(step)).alias("x"),
                    (F.col("s") / F.lit(norm)).alias("density"))
            .orderBy("point"))


def quantity_quartiles(sales: DataFrame) -> tuple[float, float, float] | None:
    """Exact quartiles of quantity with linear interpolation, from a value histogram
    (one row per distinct quantity), so the exact percentile holds only distinct
    values. None when there are no quantities."""
    hist = (sales.filter(F.col("qtysold").isNotNull()).groupBy("qtysold")
            .agg(F.count(F.lit(1)).alias("c")))
    q = hist.agg(F.percentile("qtysold", [0.25, 0.5, 0.75], F.col("c"))).first()[0]
    return None if q is None else tuple(q)


def quantity_boxplot(sales: DataFrame) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside the 1.5 IQR fences) and the
    number of values beyond them."""
    spark = sales.sparkSession
    quartiles = quantity_quartiles(sales)
    if quartiles is None:
        return spark.range(0).select(*[F.lit(0.0).alias(c) for c in ("q1", "median", "q3")],
                                     F.lit(0).alias("lower_whisker"), F.lit(0).alias("upper_whisker"),
                                     F.lit(0).cast("bigint").alias("n_outliers"))
    q1, med, q3 = quartiles
    lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    x = F.col("qtysold")
    inside = (x >= F.lit(lo_f)) & (x <= F.lit(hi_f))
    return (sales.filter(x.isNotNull())
            .agg(F.min(F.when(inside, x)).alias("lower_whisker"),
                 F.max(F.when(inside, x)).alias("upper_whisker"),
                 F.count_if(~inside).alias("n_outliers"))
            .select(F.lit(float(q1)).alias("q1"), F.lit(float(med)).alias("median"),
                    F.lit(float(q3)).alias("q3"), "lower_whisker", "upper_whisker", "n_outliers"))


def quantity_outlier_rows(sales: DataFrame) -> DataFrame:
    """Sales lines whose quantity lies beyond the box-plot fences, all columns."""
    quartiles = quantity_quartiles(sales)
    if quartiles is None:
        return sales.filter(F.lit(False))
    q1, _, q3 = quartiles
    lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    x = F.col("qtysold")
    return sales.filter(x.isNotNull() & ((x < F.lit(lo_f)) | (x > F.lit(hi_f))))


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue (0 when all null), ties to the
    smaller key. A distributed top-k: only each partition's best ``k`` are merged."""
    per_product = (sales.filter(F.col("productid").isNotNull()).groupBy("productid")
                   .agg(_zero_sum("revenue", "revenue")))
    order = [F.desc("revenue"), F.asc("productid")]
    best = per_product.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "productid", "revenue")


# ---- jobs over a source folder -------------------------------------------------------

def revenue_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per typed store city."""
    return revenue_by_city(read_table(spark, source_dir, "sales_extract"),
                           read_table(spark, source_dir, "stores"))


def revenue_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month number."""
    return revenue_by_month(read_table(spark, source_dir, "sales_extract"),
                            read_table(spark, source_dir, "calendar"))


def revenue_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue histogram."""
    return revenue_histogram(read_table(spark, source_dir, "sales_extract"))


def revenue_kde_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue density curve."""
    return revenue_kde(read_table(spark, source_dir, "sales_extract"))


def quantity_boxplot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity box plot."""
    return quantity_boxplot(read_table(spark, source_dir, "sales_extract"))


def quantity_outlier_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity outlier lines."""
    return quantity_outlier_rows(read_table(spark, source_dir, "sales_extract"))


def top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-selling products."""
    return top_products(read_table(spark, source_dir, "sales_extract"))

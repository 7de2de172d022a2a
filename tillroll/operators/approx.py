"""Approximate summaries for very large extracts: quartiles, distinct counts, medians
and heavy-hitter products, each in one pass with bounded memory per task.

Quantiles use Spark's quantile sketches (``percentile_approx``, and KLL sketches
where per-key sketches are merged across a join), distinct counts HyperLogLog++
(``approx_count_distinct``), and heavy hitters a Misra-Gries summary per partition
whose counters are merged by a grouped sum.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.common import distinct_if
from tillroll.session import shared_dir
from tillroll.sources.tables import read_table

# Rank error of percentile_approx is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Size of the KLL quantile sketches; k = 1000 keeps the normalized rank error near 0.4%.
KLL_K = 1000


def approx_quantity_quartiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles of quantity that occur in the data, within n/accuracy ranks."""
    q = F.percentile_approx("qtysold", [0.25, 0.5, 0.75], accuracy)
    return (sales.agg(q.alias("q")).filter(F.col("q").isNotNull())
            .select(F.col("q")[0].cast("int").alias("q1"), F.col("q")[1].cast("int").alias("median"),
                    F.col("q")[2].cast("int").alias("q3")))


def approx_distinct_products_by_store(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct products per store (HyperLogLog++, relative
    standard deviation ``rsd``). Sketches merge map-side, so the busiest store costs
    one sketch per partition, not a skewed shuffle."""
    return (sales.filter(F.col("storeid").isNotNull()).groupBy("storeid")
            .agg(F.approx_count_distinct("productid", rsd).cast("bigint").alias("n_products")))


def approx_revenue_median_by_region(sales: DataFrame, stores: DataFrame, k: int = KLL_K,
                                    dedupe: bool = True) -> DataFrame:
    """Median sales-line revenue per store region: a revenue value from the data whose
    rank is within about 0.4% (k = 1000) of the middle.

    Revenue is sketched per store first (a KLL quantile sketch over whole cents), so
    the busiest store is combined map-side and the join to the stores sees one sketch
    per store; the sketches of a region are then merged and queried for the median.
    A store key with several store rows contributes its sketch to each row's region.
    """
    cents = (F.col("revenue") * 100).cast("bigint")
    per_store = (distinct_if(sales, dedupe).groupBy("storeid")
                 .agg(F.kll_sketch_agg_bigint(cents, k).alias("_sk"), F.count("revenue").alias("_n")))
    st = distinct_if(stores, dedupe).select("storeid", "region")
    per_region = (per_store.join(st, "storeid").groupBy("region")
                  .agg(F.kll_merge_agg_bigint("_sk").alias("_sk"), F.sum("_n").alias("_n")))
    median_cents = F.kll_sketch_get_quantile_bigint("_sk", F.lit(0.5))
    to_money = (median_cents.cast("decimal(18,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(10,2)")
    return per_region.filter(F.col("_n") > 0).select("region", to_money.alias("median_revenue"))


def _misra_gries(column: str, k: int):
    """Misra-Gries summary of one partition: at most ``k`` counters, each an
    undercount of its value's true count by at most rows/(k+1). Also returns the
    partition's row count (as the row with ``is_total``)."""
    def run(batches):
        counters: dict[int, int] = {}
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            for found in batch.column(column).drop_null().value_counts():
                value = found["values"].as_py()
                counters[value] = counters.get(value, 0) + found["counts"].as_py()
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {v: c - cut for v, c in counters.items() if c > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array([*counters, None], pa.int64()), pa.array([*counters.values(), rows], pa.int64()),
             pa.array([False] * len(counters) + [True])], [column, "est", "is_total"])
    return run


def approx_top_products(sales: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Products holding at least ``support`` of all sales lines, found in one pass.

    Each partition keeps a Misra-Gries summary with ``k = ceil(1/error)`` counters;
    summing the summaries per product gives counts that are never above the truth
    and at most ``error * n`` below it. Reporting products whose count reaches
    ``error * n`` therefore includes every product at ``support`` or more (for
    ``support >= 2 * error``) and none under ``error``. The merged summary is small
    (at most k rows per partition) and is checkpointed so the data is read once.
    """
    k = int(-(-1 // error))
    schema = "productid bigint, est bigint, is_total boolean"
    summary = (sales.select("productid").mapInArrow(_misra_gries("productid", k), schema)
               .groupBy("is_total", "productid").agg(F.sum("est").alias("est")))
    shared_dir(sales.sparkSession)
    summary = summary.checkpoint(eager=True)
    total = summary.filter(F.col("is_total")).agg(F.sum("est")).first()[0] or 0
    return (summary.filter(~F.col("is_total") & (F.col("est") >= F.lit(error * total)))
            .select("productid", F.col("est").cast("bigint").alias("n_lines")))


# ---- jobs over a source folder -------------------------------------------------------

def approx_quantity_quartiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantity quartiles."""
    return approx_quantity_quartiles(read_table(spark, source_dir, "sales_extract"))


def approx_distinct_products_by_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct products per store."""
    return approx_distinct_products_by_store(read_table(spark, source_dir, "sales_extract"))


def approx_revenue_median_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median line revenue per region."""
    return approx_revenue_median_by_region(read_table(spark, source_dir, "sales_extract"),
                                           read_table(spark, source_dir, "stores"))


def approx_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-hitter products."""
    return approx_top_products(read_table(spark, source_dir, "sales_extract"))

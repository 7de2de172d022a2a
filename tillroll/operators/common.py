"""Small building blocks shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def distinct_if(df: DataFrame, dedupe: bool) -> DataFrame:
    """Drop exact repeats when asked. Partial aggregation collapses copies inside each
    partition before the shuffle, so a group of copies never lands whole in one task."""
    return df.distinct() if dedupe else df


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt by ``columns`` to all shuffle partitions, for grouping by columns that
    hardly repeat. Each task then holds its share of the groups. Grouped where they are read,
    nearly all rows of an input file would stay in one task's memory, and adaptive execution
    would join partitions of keys that are small only while compressed."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def stored_keys(keys: DataFrame, few: int = 500_000) -> DataFrame:
    """Distinct keys, computed once, for joins with tables in which single keys may have
    very many rows. Such a join never sorts the table: a few keys go to all tasks, and
    more are spread and hashed."""
    shared_dir(keys.sparkSession)
    stored = keys.checkpoint()
    return F.broadcast(stored) if stored.count() <= few else stored.hint("shuffle_hash")


def presum(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sales totals per key combination, computed before joining dimensions.

    Joining the pre-summed rows instead of every sales line shrinks the join input to
    one row per key and takes hot keys out of the join: their lines are combined in
    the map-side partial aggregation. ``_n`` counts lines, ``_rev`` and ``_qty`` sum
    revenue and quantity (null when all are null).
    """
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("revenue").alias("_rev"),
        F.sum("qtysold").alias("_qty"))


def money_total(col: str | Column, alias: str) -> Column:
    """A sum of money as ``decimal(20,2)``, the type of a sum over ``decimal(10,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("decimal(20,2)").alias(alias)


def totals(rev: str = "_rev", qty: str = "_qty") -> list[Column]:
    """Revenue and quantity totals over pre-summed rows."""
    return [money_total(rev, "total_revenue"),
            F.sum(qty).cast("bigint").alias("total_quantity")]


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank", spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    Two rounds keep any one group from being sorted whole in one task: first the top
    ``k`` within each (group, hash bucket), then the top ``k`` among those at most
    ``k * spread`` candidates per group. ``order`` must be a total order for a stable
    result.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    candidates = (df.withColumn("_bucket", bucket)
                  .withColumn("_r", F.row_number().over(first))
                  .filter(F.col("_r") <= k).drop("_r", "_bucket"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final))
            .filter(F.col(rank_col) <= k))

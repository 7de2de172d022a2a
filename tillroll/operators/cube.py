"""Sales totals at every level of region, category and year, for reports that drill down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.common import distinct_if, totals
from tillroll.sources.tables import read_table

LEVELS = ("region", "category", "year")

SALES_CUBE_SQL = """
SELECT grouping(st.region) = 0 AS by_region, grouping(p.category) = 0 AS by_category, grouping(c.year) = 0 AS by_year,
       st.region, p.category, c.year, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(s.qtysold) AS BIGINT) AS total_quantity, count(DISTINCT s.storeid) AS n_stores
FROM (SELECT DISTINCT * FROM sales_extract) s JOIN (SELECT DISTINCT * FROM stores) st ON s.storeid = st.storeid
JOIN (SELECT DISTINCT * FROM products) p ON s.productid = p.productid
JOIN (SELECT DISTINCT * FROM calendar) c ON s.dateid = c.dateid
GROUP BY CUBE (st.region, p.category, c.year) HAVING count(*) > 0
"""
"""Expected-result SQL (DuckDB dialect) over the raw tables."""


def sales_cube(sales: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame,
               dedupe: bool = True) -> DataFrame:
    """Revenue, units and selling stores for every combination of region, category and year, with
    all subtotals and the grand total.

    ``by_region``, ``by_category`` and ``by_year`` tell a subtotal from a group whose value is
    null. Lines are summed per store and lowest level first, so only those sums are
    repeated for the eight levels, not the sales lines."""
    st = distinct_if(stores, dedupe).select("storeid", "region")
    prod = distinct_if(products, dedupe).select("productid", "category")
    cal = distinct_if(calendar, dedupe).select("dateid", "year")
    lowest = (distinct_if(sales, dedupe).join(st, "storeid").join(prod, "productid").join(cal, "dateid")
              .groupBy("storeid", *LEVELS).agg(F.sum("revenue").alias("_rev"), F.sum("qtysold").alias("_qty")))
    cube = lowest.cube(*LEVELS).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in LEVELS], *totals(),
        F.count_distinct("storeid").alias("n_stores"))
    # The grand total of no lines at all is not a group.
    return cube.where("n_stores > 0").select(
        *[f"by_{c}" for c in LEVELS], *LEVELS, "total_revenue", "total_quantity", "n_stores")


def sales_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales cube over the raw extracts."""
    return sales_cube(*[read_table(spark, source_dir, t) for t in ("sales_extract", "stores", "products", "calendar")])

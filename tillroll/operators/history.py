"""Dated versions of products, and sales valued at the list price of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import dateid_to_day
from tillroll.operators.common import money_total
from tillroll.schemas import DIM_PRODUCT, TableSpec
from tillroll.session import run_dir
from tillroll.sources.tables import read_table
from tillroll.sources.versions import Change, VersionedTables

VALUES = [c for c in DIM_PRODUCT.columns if c != "productid"]
_VALUE_FIELDS = [f for f in DIM_PRODUCT.schema.fields if f.name in VALUES]

DAY_LINES = TableSpec("daylines", T.StructType([
    T.StructField("productid", T.LongType()), T.StructField("changed_on", T.DateType()), T.StructField("change_line", T.LongType()),
    *_VALUE_FIELDS]), key="productid")
VERSIONS = TableSpec("versions", T.StructType([
    T.StructField("productid", T.LongType()), T.StructField("version", T.IntegerType()), *_VALUE_FIELDS,
    T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]), key="productid")


def line_of_day(lines: DataFrame) -> DataFrame:
    """The last line per product and day."""
    last = F.max_by(F.struct("change_line", *VALUES), "change_line").alias("last")
    return lines.groupBy("productid", "changed_on").agg(last).select("productid", "changed_on", "last.*")


def product_versions(lines: DataFrame) -> DataFrame:
    """One row per version of a product. A version begins on a day whose last line has other values than
    the line before it, and ends where the next one begins."""
    by_day = Window.partitionBy("productid").orderBy("changed_on")
    values = F.struct(*VALUES)
    changes = (line_of_day(lines).withColumn("before", F.lag(values).over(by_day))
               .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(values)))
    return changes.select("productid", F.row_number().over(by_day).alias("version"), *VALUES,
                          F.col("changed_on").alias("valid_from"), F.lead("changed_on").over(by_day).alias("valid_to"))


class ProductHistory:
    """A stored history that deliveries extend and correct. Lines may come late, repeatedly and in any
    order: the versions of the products named by a delivery are worked out anew from all their lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = VersionedTables(spark, root, {s.name: s for s in (DAY_LINES, VERSIONS)})

    def add(self, lines: DataFrame) -> None:
        """Take in a delivery. Lines and versions change in one step."""
        base = self.tables.current()
        held = self.tables.read("daylines", base).join(lines.select("productid").distinct(), "productid", "left_semi")
        lines = line_of_day(held.unionByName(lines.select(held.columns)))
        self.tables.publish({"daylines": Change("merge", lines), "versions": Change("merge", product_versions(lines))}, base=base)

    def read(self) -> DataFrame:
        return self.tables.read("versions")


def store_discounts(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Per store and year, how far sales stayed below the list prices of their days.

    Sales are summed per product, store and day first. Prices are looked up once per product and day,
    among the versions of that product, so neither a much sold product nor its history multiplies lines."""
    usable = sales.where("storeid IS NOT NULL AND qtysold IS NOT NULL AND revenue IS NOT NULL")
    daily = (usable.groupBy("productid", "storeid", "dateid")
             .agg(F.count("*").alias("n"), F.sum("qtysold").alias("units"), F.sum("revenue").alias("revenue"))
             .withColumn("day", dateid_to_day("dateid")).where("day IS NOT NULL"))
    held = versions.select(F.col("productid").alias("id"), "saleprice", "valid_from", "valid_to").where("saleprice IS NOT NULL")
    in_force = (F.col("productid") == F.col("id")) & (F.col("day") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    prices = daily.select("productid", "day").distinct().join(held, in_force).select("productid", "day", "saleprice")
    list_value, revenue = F.col("list_value").cast("double"), F.col("revenue").cast("double")
    return (daily.join(prices, ["productid", "day"]).groupBy("storeid", F.year("day").alias("year"))
            .agg(F.sum("n").alias("n_sales"), money_total(F.col("units") * F.col("saleprice"), "list_value"), money_total("revenue", "revenue"))
            .withColumn("discount_share", F.when(list_value != 0, 1 - revenue / list_value)))


# ---- jobs over a source folder -------------------------------------------------------

def dimension_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versions of all products, stored in a new history."""
    history = ProductHistory(spark, run_dir(spark, "product-history"))
    history.add(read_table(spark, source_dir, "product_changes"))
    return history.read()


def store_discounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount on list price per store and year."""
    return store_discounts(read_table(spark, source_dir, "sales_extract").distinct(),
                           product_versions(read_table(spark, source_dir, "product_changes")))


# ---- the same results in DuckDB SQL ----------------------------------------------------

_VERSIONS_SQL = """
days AS (SELECT *, row(productname, category, subcategory, costprice, saleprice) AS v FROM product_changes
         QUALIFY row_number() OVER (PARTITION BY productid, changed_on ORDER BY change_line DESC) = 1),
turns AS (SELECT * FROM days WINDOW w AS (PARTITION BY productid ORDER BY changed_on)
          QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w),
versions AS (SELECT productid, CAST(row_number() OVER w AS INT) AS version, productname, category, subcategory, costprice, saleprice,
                    changed_on AS valid_from, lead(changed_on) OVER w AS valid_to
             FROM turns WINDOW w AS (PARTITION BY productid ORDER BY changed_on))"""

DIMENSION_HISTORY_SQL = f"WITH {_VERSIONS_SQL} SELECT * FROM versions"

STORE_DISCOUNTS_SQL = f"""
WITH {_VERSIONS_SQL},
sales AS (SELECT DISTINCT * FROM sales_extract),
dated AS (SELECT *, CAST(try_strptime(CAST(dateid AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM sales
          WHERE storeid IS NOT NULL AND qtysold IS NOT NULL AND revenue IS NOT NULL)
SELECT storeid, CAST(year(day) AS INT) AS year, count(*) AS n_sales, CAST(sum(qtysold * saleprice) AS DECIMAL(20,2)) AS list_value,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       1 - CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(qtysold * saleprice) AS DOUBLE), 0) AS discount_share
FROM dated d JOIN versions v ON d.productid = v.productid AND day >= valid_from AND (valid_to IS NULL OR day < valid_to)
WHERE saleprice IS NOT NULL GROUP BY ALL
"""

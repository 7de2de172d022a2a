"""Sales KPIs over the star schema: revenue, quantity and list-price margin.

Every KPI joins the sales fact to one or more dimensions with inner equi-joins (a sale
with a null or unknown key drops out) and sums revenue and quantity; a sum over only
nulls is null and a null group is kept. Over raw extracts (``dedupe=True``) exact
repeats are removed first; warehouse tables, whose keys are validated on load, skip
that shuffle.

Plan shape: sales are summed per dimension key *before* the join (see
:func:`~tillroll.operators.common.presum`), so the join sees one row per key and the
hot store or product is combined map-side instead of skewing a join partition.
Dimensions are joined by equi-join; Spark broadcasts them while their measured size
is under the broadcast threshold and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import list_margin, rounded_margin
from tillroll.functions.text import strip_ws
from tillroll.operators.cleaning import standardize_city, with_calendar_flags
from tillroll.operators.common import distinct_if, money_total, presum, top_k_per_group, totals
from tillroll.sources.tables import read_table


def _calendar(calendar: DataFrame, dedupe: bool) -> DataFrame:
    return with_calendar_flags(distinct_if(calendar, dedupe))


# ---- the eight dashboard views ----------------------------------------------------

def sales_by_region(sales: DataFrame, stores: DataFrame, dedupe: bool = True) -> DataFrame:
    """Total revenue and units per store region (region as stored; null is a group)."""
    per_store = presum(distinct_if(sales, dedupe), ["storeid"])
    st = distinct_if(stores, dedupe).select("storeid", "region")
    return per_store.join(st, "storeid").groupBy("region").agg(*totals())


def monthly_sales(sales: DataFrame, calendar: DataFrame, dedupe: bool = True) -> DataFrame:
    """Totals per supplied (year, month), with the lowest and highest ISO week that had
    a sale. The week is paired with the supplied year, so January may show 52 or 53."""
    per_day = presum(distinct_if(sales, dedupe), ["dateid"])
    cal = _calendar(calendar, dedupe).select("dateid", "year", "month", "weeknumber")
    return (per_day.join(cal, "dateid").groupBy("year", "month")
            .agg(F.min("weeknumber").alias("first_week_of_month"),
                 F.max("weeknumber").alias("last_week_of_month"), *totals())
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month")))


def weekly_sales(sales: DataFrame, calendar: DataFrame, dedupe: bool = True) -> DataFrame:
    """Totals per supplied calendar year and ISO week number (a null week is a group)."""
    per_day = presum(distinct_if(sales, dedupe), ["dateid"])
    cal = _calendar(calendar, dedupe).select("dateid", "year", "weeknumber")
    return (per_day.join(cal, "dateid").groupBy("year", "weeknumber").agg(*totals())
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("weeknumber")))


def weekend_sales_comparison(sales: DataFrame, calendar: DataFrame,
                             dedupe: bool = True) -> DataFrame:
    """Weekend against weekday totals per month number, all years pooled."""
    per_day = presum(distinct_if(sales, dedupe), ["dateid"])
    cal = _calendar(calendar, dedupe).select("dateid", "isweekend", "month")
    return (per_day.join(cal, "dateid").groupBy("isweekend", "month").agg(*totals())
            .orderBy(F.asc_nulls_last("month"), F.desc_nulls_first("isweekend")))


def product_performance(sales: DataFrame, products: DataFrame, dedupe: bool = True) -> DataFrame:
    """Totals per sold product with its average list-price margin.

    Groups are (productid, productname, category, subcategory). All product rows of a
    group share one productid and so the same sales, so the mean margin over joined
    sales lines equals the mean over the group's product rows.
    """
    per_product = presum(distinct_if(sales, dedupe), ["productid"])
    prod = distinct_if(products, dedupe)
    return (per_product.join(prod, "productid")
            .groupBy("productid", "productname", "category", "subcategory")
            .agg(*totals(),
                 rounded_margin(F.avg(list_margin())).alias("avg_profit_margin")))


def monthly_sales_by_category(sales: DataFrame, calendar: DataFrame, products: DataFrame,
                              dedupe: bool = True) -> DataFrame:
    """Three-table star join: totals per year, month, category and subcategory."""
    lines = distinct_if(sales, dedupe)
    cal = _calendar(calendar, dedupe).select("dateid", "year", "month")
    prod = distinct_if(products, dedupe).select("productid", "category", "subcategory")
    return (lines.join(cal, "dateid").join(prod, "productid")
            .groupBy("year", "month", "category", "subcategory").agg(*totals("revenue", "qtysold"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month")))


def top_region(sales: DataFrame, stores: DataFrame, dedupe: bool = True) -> DataFrame:
    """The region with the highest revenue. A null total ranks first (as SQL sorts
    nulls in descending order); ties go to the smaller region text, null last."""
    return (sales_by_region(sales, stores, dedupe).select("region", "total_revenue")
            .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("region"))
            .limit(1))


def profit_margin_by_product(products: DataFrame, dedupe: bool = True) -> DataFrame:
    """List-price margin of every product, sold or not."""
    return distinct_if(products, dedupe).select(
        "productid", "productname", rounded_margin(list_margin()).alias("profit_margin"))


# ---- further dashboard tables -----------------------------------------------------

def sales_by_region_month(sales: DataFrame, stores: DataFrame, calendar: DataFrame,
                          dedupe: bool = True) -> DataFrame:
    """Revenue and units per store region, supplied year and month."""
    lines = distinct_if(sales, dedupe)
    st = distinct_if(stores, dedupe).select("storeid", "region")
    cal = _calendar(calendar, dedupe).select("dateid", "year", "month")
    return (lines.join(st, "storeid").join(cal, "dateid")
            .groupBy("region", "year", "month").agg(*totals("revenue", "qtysold")))


def store_performance(sales: DataFrame, stores: DataFrame, lookup: DataFrame,
                      dedupe: bool = True) -> DataFrame:
    """Totals per standardized store row, stores without sales included (0 lines,
    null totals)."""
    std = standardize_city(stores, lookup).distinct()
    per_store = presum(distinct_if(sales, dedupe), ["storeid"])
    return (std.join(per_store, "storeid", "left")
            .select("storeid", "storename", "city", "region",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_sales"),
                    F.col("_rev").cast("decimal(20,2)").alias("total_revenue"),
                    F.col("_qty").cast("bigint").alias("total_quantity")))


def daily_revenue(sales: DataFrame, dedupe: bool = True) -> DataFrame:
    """Revenue, units and sales lines per sale day (null day is a group)."""
    return (distinct_if(sales, dedupe).groupBy("dateid")
            .agg(F.count(F.lit(1)).alias("n_sales"), money_total("revenue", "total_revenue"),
                 F.sum("qtysold").cast("bigint").alias("total_quantity")))


def category_weekend_mix(sales: DataFrame, products: DataFrame, calendar: DataFrame,
                         dedupe: bool = True) -> DataFrame:
    """Share of each category's revenue taken on Saturdays and Sundays."""
    lines = distinct_if(sales, dedupe)
    cal = _calendar(calendar, dedupe).select("dateid", "isweekend")
    prod = distinct_if(products, dedupe).select("productid", "category")
    zero = F.lit(0).cast("decimal(20,2)")
    mix = (lines.join(cal, "dateid").join(prod, "productid").groupBy("category")
           .agg(F.coalesce(money_total(F.when(F.col("isweekend"), F.col("revenue")), "w"), zero)
                .alias("weekend_revenue"),
                F.coalesce(money_total("revenue", "t"), zero).alias("total_revenue")))
    share = F.when(F.col("total_revenue") != 0,
                   F.col("weekend_revenue").cast("double") / F.col("total_revenue").cast("double"))
    return mix.withColumn("weekend_share", share)


def normalized_category(col: str = "category"):
    """Category compared without surrounding white space or case; null, empty and the
    text ``null`` form one null group."""
    norm = F.lower(strip_ws(F.col(col)))
    return F.when(~norm.isin("", "null"), norm)


def top_products_per_category(sales: DataFrame, products: DataFrame, k: int = 5,
                              dedupe: bool = True) -> DataFrame:
    """The ``k`` products with the highest revenue within each normalized category."""
    perf = product_performance(sales, products, dedupe).withColumn(
        "_cat", normalized_category())
    order = [F.desc_nulls_last("total_revenue"), F.asc("productid"),
             F.asc_nulls_last("productname"), F.asc_nulls_last("subcategory"),
             F.asc_nulls_last("category")]
    top = top_k_per_group(perf, ["_cat"], order, k)
    return top.select(F.col("_cat").alias("category"), "rank", "productid", "productname",
                      "total_revenue")


def year_over_year_monthly(sales: DataFrame, calendar: DataFrame, dedupe: bool = True) -> DataFrame:
    """Monthly revenue beside the same month of the previous year, and the change."""
    ms = (monthly_sales(sales, calendar, dedupe)
          .filter(F.col("year").isNotNull() & F.col("month").isNotNull())
          .select("year", "month", F.col("total_revenue").alias("revenue")))
    prior = ms.select((F.col("year") + 1).alias("year"), "month",
                      F.col("revenue").alias("prior_revenue"))
    return (ms.join(prior, ["year", "month"], "left")
            .withColumn("change", (F.col("revenue") - F.col("prior_revenue")).cast("decimal(21,2)")))


def revenue_by_standard_city(sales: DataFrame, stores: DataFrame, lookup: DataFrame,
                             dedupe: bool = True) -> DataFrame:
    """Revenue per standardized city (unmapped stores form the null group) and the
    number of its stores with at least one sale."""
    std = standardize_city(stores, lookup).distinct().select("storeid", "city")
    per_store = presum(distinct_if(sales, dedupe), ["storeid"])
    return (per_store.join(std, "storeid").groupBy("city")
            .agg(money_total("_rev", "total_revenue"),
                 F.countDistinct("storeid").alias("n_stores")))


def unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Product keys of the master that no sales line names.

    The sales side is reduced to its distinct product keys (partial aggregation) before
    the anti-join, so a hot product never skews the join."""
    sold = sales.select("productid").filter(F.col("productid").isNotNull()).distinct()
    return products.select("productid").distinct().join(sold, "productid", "left_anti")


def region_revenue_share(sales: DataFrame, stores: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each region's share of all revenue attributed to a region.

    The window spans the per-region result only (one row per region value)."""
    sbr = sales_by_region(sales, stores, dedupe).select("region", "total_revenue")
    grand = F.sum("total_revenue").over(Window.partitionBy())
    share = F.when(F.col("total_revenue").isNotNull() & (F.col("_all") != 0),
                   F.col("total_revenue").cast("double") / F.col("_all").cast("double"))
    return sbr.withColumn("_all", grand).withColumn("share", share).drop("_all")


def store_top_by_region(sales: DataFrame, stores: DataFrame, k: int = 10,
                        dedupe: bool = True) -> DataFrame:
    """The ``k`` stores with the highest revenue in each region (null region is a
    group), with their units; ties go to the smaller store key, then name."""
    per_store = presum(distinct_if(sales, dedupe), ["storeid"])
    st = distinct_if(stores, dedupe).select("storeid", "storename", "region")
    ranked = per_store.join(st, "storeid").select(
        "region", "storeid", "storename", F.col("_rev").cast("decimal(20,2)").alias("total_revenue"),
        F.col("_qty").cast("bigint").alias("total_quantity"))
    order = [F.desc_nulls_last("total_revenue"), F.asc("storeid"), F.asc_nulls_last("storename")]
    return top_k_per_group(ranked, ["region"], order, k).select(
        "region", "rank", "storeid", "storename", "total_revenue", "total_quantity")


def gross_profit_by_category(sales: DataFrame, products: DataFrame, calendar: DataFrame,
                             dedupe: bool = True) -> DataFrame:
    """Revenue, cost of goods (units times unit cost) and gross profit per supplied
    year, month and product category.

    A line without units adds no cost; a product without a cost adds none either."""
    lines = distinct_if(sales, dedupe)
    cal = _calendar(calendar, dedupe).select("dateid", "year", "month")
    prod = distinct_if(products, dedupe).select("productid", "category", "costprice")
    cost = F.col("qtysold") * F.col("costprice")
    out = (lines.join(cal, "dateid").join(prod, "productid")
           .groupBy("year", "month", "category")
           .agg(money_total("revenue", "total_revenue"), F.sum(cost).cast("decimal(22,2)").alias("total_cost")))
    return out.withColumn("gross_profit", (F.col("total_revenue") - F.col("total_cost")).cast("decimal(22,2)"))


def category_share_by_region(sales: DataFrame, stores: DataFrame, products: DataFrame,
                             dedupe: bool = True) -> DataFrame:
    """Each product category's revenue within a store region and its share of the
    region's revenue (regions and categories as stored, null their own groups).

    The share divides by the
    region's total over its categories, a window over the per-(region, category) rows
    of one region only. The share is null when the category's revenue is null or the
    region's total is 0 or null."""
    lines = distinct_if(sales, dedupe)
    st = distinct_if(stores, dedupe).select("storeid", "region")
    prod = distinct_if(products, dedupe).select("productid", "category")
    mix = (lines.join(st, "storeid").join(prod, "productid").groupBy("region", "category")
           .agg(money_total("revenue", "revenue")))
    region_total = F.sum("revenue").over(Window.partitionBy("region"))
    share = F.when(F.col("revenue").isNotNull() & (F.col("_all") != 0),
                   F.col("revenue").cast("double") / F.col("_all").cast("double"))
    return mix.withColumn("_all", region_total).withColumn("share", share).drop("_all")


# ---- jobs over a source folder -------------------------------------------------------

def _t(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


def sales_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per store region from the raw extracts."""
    return sales_by_region(*_t(spark, source_dir, "sales_extract", "stores"))


def monthly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals with first and last ISO week."""
    return monthly_sales(*_t(spark, source_dir, "sales_extract", "calendar"))


def weekly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per year and ISO week."""
    return weekly_sales(*_t(spark, source_dir, "sales_extract", "calendar"))


def weekend_sales_comparison_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend against weekday totals per month."""
    return weekend_sales_comparison(*_t(spark, source_dir, "sales_extract", "calendar"))


def product_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals and margin per sold product."""
    return product_performance(*_t(spark, source_dir, "sales_extract", "products"))


def monthly_sales_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per month and product category."""
    return monthly_sales_by_category(*_t(spark, source_dir, "sales_extract", "calendar", "products"))


def top_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The region with the highest revenue."""
    return top_region(*_t(spark, source_dir, "sales_extract", "stores"))


def profit_margin_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin of every product."""
    return profit_margin_by_product(*_t(spark, source_dir, "products"))


def sales_by_region_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional monthly trend."""
    return sales_by_region_month(*_t(spark, source_dir, "sales_extract", "stores", "calendar"))


def store_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per standardized store, stores without sales included."""
    return store_performance(*_t(spark, source_dir, "sales_extract", "stores", "cities_lookup"))


def daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per sale day."""
    return daily_revenue(*_t(spark, source_dir, "sales_extract"))


def category_weekend_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend share of revenue per category."""
    return category_weekend_mix(*_t(spark, source_dir, "sales_extract", "products", "calendar"))


def top_products_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best-selling products per category."""
    return top_products_per_category(*_t(spark, source_dir, "sales_extract", "products"))


def year_over_year_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue against the previous year."""
    return year_over_year_monthly(*_t(spark, source_dir, "sales_extract", "calendar"))


def revenue_by_standard_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per standardized city."""
    return revenue_by_standard_city(*_t(spark, source_dir, "sales_extract", "stores", "cities_lookup"))


def unsold_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products never sold."""
    return unsold_products(*_t(spark, source_dir, "products", "sales_extract"))


def store_top_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-selling stores per region."""
    return store_top_by_region(*_t(spark, source_dir, "sales_extract", "stores"))


def gross_profit_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gross profit per category."""
    return gross_profit_by_category(*_t(spark, source_dir, "sales_extract", "products", "calendar"))


def category_share_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category revenue shares within each region."""
    return category_share_by_region(*_t(spark, source_dir, "sales_extract", "stores", "products"))


def region_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue share per region."""
    return region_revenue_share(*_t(spark, source_dir, "sales_extract", "stores"))

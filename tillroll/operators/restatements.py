"""How each sales delivery changes monthly totals that were already published.

Totals are never computed twice. A delivered line adds its own amounts and takes back those of the line, or
lines, that it replaces. These signed amounts are summed per delivery and day, then per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import with_dateid_as_long
from tillroll.operators.cleaning import with_calendar_flags
from tillroll.operators.cleaning_sql import SALES_BATCH_TYPED_CTE
from tillroll.operators.incremental import latest_per_key
from tillroll.schemas import SALES_COLUMNS
from tillroll.sources.tables import read_table


def delivery_rows(batch: DataFrame) -> DataFrame:
    """What each delivery (``batch_id``) leaves per key: its last line, with an integer ``dateid``. Lines
    whose date text is not a number are passed over."""
    typed = with_dateid_as_long(batch).where("valid")
    keyed = typed.withColumn("key", F.struct("batch_id", "salesid"))
    return latest_per_key(keyed, "key", columns=[*SALES_COLUMNS, "batch_id"]).drop("key", "batch_line")


def month_restatements(sales: DataFrame, deliveries: DataFrame, calendar: DataFrame) -> DataFrame:
    """``revenue_change`` and ``quantity_change`` per delivery and month that it changes. ``sales`` holds
    the rows before any delivery, ``deliveries`` those of :func:`delivery_rows`."""
    of_key = Window.partitionBy("salesid").orderBy("batch_id")
    amounts = ["batch_id", "dateid", "revenue", "qtysold"]
    dated = deliveries.withColumn("next", F.lead("batch_id").over(of_key))
    first = deliveries.groupBy("salesid").agg(F.min("batch_id").alias("batch_id"))
    back = (dated.where("next IS NOT NULL").select(F.col("next").alias("batch_id"), *amounts[1:])
            .unionByName(sales.join(first, "salesid").select(amounts)))
    signed = deliveries.select(amounts).unionByName(back.select(
        "batch_id", "dateid", (-F.col("revenue")).cast("decimal(10,2)").alias("revenue"), (-F.col("qtysold")).alias("qtysold")))
    daily = signed.groupBy("batch_id", "dateid").agg(F.sum("revenue").alias("revenue"), F.sum("qtysold").alias("quantity"))
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    return (daily.join(with_calendar_flags(calendar).select("dateid", "year", "month"), "dateid").groupBy("batch_id", "year", "month")
            .agg(total("revenue", "decimal(21,2)").alias("revenue_change"), total("quantity", "bigint").alias("quantity_change"))
            .where("revenue_change != 0 OR quantity_change != 0"))


def month_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The months that each incoming delivery restates."""
    return month_restatements(read_table(spark, source_dir, "sales_extract").distinct(),
                              delivery_rows(read_table(spark, source_dir, "sales_batch")),
                              read_table(spark, source_dir, "calendar").distinct())


MONTH_RESTATEMENTS_SQL = f"""
WITH {SALES_BATCH_TYPED_CTE},
deltas AS (SELECT * FROM batch_typed WHERE valid
           QUALIFY row_number() OVER (PARTITION BY batch_id, salesid ORDER BY batch_line DESC) = 1),
points AS (SELECT DISTINCT batch_id AS k FROM deltas UNION SELECT 0),
facts AS (SELECT k, dateid, revenue, qtysold FROM points JOIN deltas ON batch_id <= k
          QUALIFY row_number() OVER (PARTITION BY k, salesid ORDER BY batch_id DESC) = 1
          UNION ALL
          SELECT k, dateid, revenue, qtysold FROM points, (SELECT DISTINCT * FROM sales_extract) s
          WHERE NOT EXISTS (SELECT 1 FROM deltas d WHERE d.salesid = s.salesid AND d.batch_id <= k)),
months AS (SELECT k, year, month, sum(revenue) AS revenue, sum(qtysold) AS quantity
           FROM facts JOIN (SELECT DISTINCT * FROM calendar) USING (dateid) GROUP BY ALL),
steps AS (SELECT k, lag(k) OVER (ORDER BY k) AS before FROM points),
cells AS (SELECT s.k, s.before, m.year, m.month FROM steps s, (SELECT DISTINCT year, month FROM months) m WHERE s.before IS NOT NULL)
SELECT CAST(c.k AS INT) AS batch_id, c.year, c.month,
       CAST(coalesce(a.revenue, 0) - coalesce(b.revenue, 0) AS DECIMAL(21,2)) AS revenue_change,
       CAST(coalesce(a.quantity, 0) - coalesce(b.quantity, 0) AS BIGINT) AS quantity_change
FROM cells c LEFT JOIN months a ON a.k = c.k AND a.year = c.year AND a.month = c.month
             LEFT JOIN months b ON b.k = c.before AND b.year = c.year AND b.month = c.month
WHERE coalesce(a.revenue, 0) <> coalesce(b.revenue, 0) OR coalesce(a.quantity, 0) <> coalesce(b.quantity, 0)
"""

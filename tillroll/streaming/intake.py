"""Unchecked sales lines as a stream into two tables: the fact, and the lines set aside with reasons.

Both tables and the number of the last micro-batch change in one step. A micro-batch that Spark repeats after a
stop is recognized by its number and skipped, so each line arrives exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import with_dateid_as_long
from tillroll.operators.cleaning_sql import STRIP_WS
from tillroll.operators.common import stored_keys
from tillroll.operators.quality import missing_references
from tillroll.schemas import FACT_SALES, SALES_COLUMNS, TableSpec
from tillroll.session import run_dir, shared_dir
from tillroll.sources.tables import read_table, table_pattern
from tillroll.sources.versions import Change, VersionedTables

INTAKE_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType() if f.name == "dateid" else f.dataType) for f in FACT_SALES.schema.fields
] + [T.StructField("intake_line", T.LongType())])

QUARANTINE = TableSpec("quarantine", T.StructType([
    T.StructField("intake_line", T.LongType()), T.StructField("reason", T.StringType()), *INTAKE_SCHEMA.fields[:-1]]), key="intake_line")


def with_reasons(lines: DataFrame, calendar: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``day``, the integer date key, and ``reasons`` that keep a line out of the fact."""
    typed = with_dateid_as_long(lines.withColumn("day", F.col("dateid")), "day", "valid")
    masters = {"day": calendar.select(F.col("dateid").alias("day")), "productid": products, "storeid": stores}
    names = {"day": "unknown date", "productid": "unknown product", "storeid": "unknown store"}
    missing = stored_keys(missing_references(typed, masters))
    for column, reason in names.items():
        unknown = missing.where(F.col("column_name") == column).select(F.col("key_value").alias(column), F.lit(reason).alias(f"no_{column}"))
        typed = typed.join(unknown, column, "left")
    reasons = F.array(F.when(~F.col("valid"), "date text"), *[F.col(f"no_{c}") for c in names])
    return typed.select(*lines.columns, "day", F.array_compact(reasons).alias("reasons"))


class SalesIntake:
    """The fact and the quarantine under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.tables = VersionedTables(spark, root + "/tables", {"factsales": FACT_SALES, "quarantine": QUARANTINE})

    def take(self, lines: DataFrame, number: int, calendar: DataFrame, products: DataFrame, stores: DataFrame) -> None:
        """Load micro-batch ``number`` unless it is loaded already."""
        base = self.tables.current()
        if number <= base.notes.get("last_batch", -1):
            return
        judged = with_reasons(lines, calendar, products, stores).checkpoint()
        accepted = judged.where("size(reasons) = 0").withColumn("dateid", F.col("day")).select(*SALES_COLUMNS)
        aside = judged.withColumn("reason", F.explode("reasons")).select(*QUARANTINE.columns)
        self.tables.publish({"factsales": Change("append", accepted), "quarantine": Change("append", aside)},
                            {"last_batch": number}, base)

    def run(self, stream: DataFrame, calendar: DataFrame, products: DataFrame, stores: DataFrame) -> None:
        """Take in what the stream holds now, going on where the last run stopped."""
        query = (stream.writeStream.option("checkpointLocation", self.root + "/progress").trigger(availableNow=True)
                 .foreachBatch(lambda lines, number: self.take(lines, number, calendar, products, stores)).start())
        query.awaitTermination()


def read_intake(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_at_once: int = 8) -> DataFrame:
    """A stream of the unchecked lines in the Parquet files of a folder."""
    return (spark.readStream.schema(INTAKE_SCHEMA).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", str(files_at_once)).parquet(folder))


def stream_intake_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the intake into a new fact and return the lines set aside, one row per reason."""
    shared_dir(spark)
    intake = SalesIntake(spark, run_dir(spark, "sales-intake"))
    intake.run(read_intake(spark, table_pattern(source_dir, "sales_intake"), files_at_once=1000),
               *[read_table(spark, source_dir, t) for t in ("calendar", "products", "stores")])
    return intake.tables.read("quarantine")


STREAM_INTAKE_QUARANTINE_SQL = rf"""
WITH stripped AS (SELECT *, {STRIP_WS.format('dateid')} AS s FROM sales_intake),
judged AS (SELECT *, s IS NULL OR s = '' OR lower(s) = 'nan' AS missing,
                  regexp_full_match(coalesce(s, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AS numeric FROM stripped),
dated AS (SELECT *, CASE WHEN NOT missing AND numeric THEN TRY_CAST(split_part(s, '.', 1) AS BIGINT) END AS day FROM judged),
found AS (
  SELECT *, 'date text' AS reason FROM dated WHERE NOT missing AND day IS NULL
  UNION ALL SELECT *, 'unknown date' FROM dated WHERE day NOT IN (SELECT dateid FROM calendar WHERE dateid IS NOT NULL)
  UNION ALL SELECT *, 'unknown product' FROM dated WHERE productid NOT IN (SELECT productid FROM products WHERE productid IS NOT NULL)
  UNION ALL SELECT *, 'unknown store' FROM dated WHERE storeid NOT IN (SELECT storeid FROM stores WHERE storeid IS NOT NULL))
SELECT intake_line, reason, salesid, dateid, productid, storeid, qtysold, revenue FROM found
"""

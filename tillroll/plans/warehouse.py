"""The warehouse: a catalog database holding the star schema as Parquet tables.

Its tables change together, see :mod:`tillroll.sources.versions`: a load becomes visible in all
of them in one step, or in none. The database has a view of each table for SQL users.
Writes bind columns by name and conform them to the declared types; the fact is
stored range-partitioned by ``dateid`` and sorted by ``dateid, storeid`` inside each
file, so Parquet min/max statistics let date and store filters skip files and row
groups (the role secondary indexes play in a row store).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import kpis
from tillroll.operators.common import distinct_if
from tillroll.plans.kpi_views import KPI_VIEWS
from tillroll.schemas import STAR_SCHEMA, WAREHOUSE_TABLES, TableSpec
from tillroll.session import run_dir
from tillroll.sources.tables import read_table
from tillroll.sources.versions import Change, Version, VersionedTables

# Clustering of the fact table: ranges and order by date, then store. The sales key
# ends the range key so that one busy day, or one busy store on that day, can still be
# split across files.
FACT_CLUSTER_BY = ("dateid", "storeid")
FACT_RANGE_BY = ("dateid", "storeid", "salesid")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bind ``df`` to the spec by column name: declared order and types, money
    rounded to cents, omitted columns null. An unknown column is an error, and so is
    a value that does not fit its type (the write fails on it; nothing is silently
    nulled). The check runs inside the write, without an extra pass."""
    unknown = [c for c in df.columns if c not in spec.columns]
    if unknown:
        raise ValueError(f"{spec.name}: unknown columns {unknown}")
    cols = []
    for f in spec.schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        value = F.col(f.name).try_cast(f.dataType)
        misfit = F.raise_error(F.lit(f"{spec.name}.{f.name}: a value does not fit {f.dataType.simpleString()}"))
        cols.append(F.when(F.col(f.name).isNotNull() & value.isNull(), misfit)
                    .otherwise(value).alias(f.name))
    return df.select(*cols)


def cluster_fact(df: DataFrame, distinct: bool = False) -> DataFrame:
    """Range-partition by date (then store and key) and sort each partition by date,
    then store (nulls first), so each written file covers one range of dates in
    (date, store) order. Equal rows meet in one partition, where ``distinct`` removes
    repeats without moving rows again."""
    ranges = df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in FACT_RANGE_BY])
    return (distinct_if(ranges, distinct)
            .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in FACT_CLUSTER_BY]))


def prepare_rows(table: str, df: DataFrame, distinct: bool = False) -> DataFrame:
    """New rows of a warehouse table as they are stored."""
    out = conform(df, WAREHOUSE_TABLES[table])
    return cluster_fact(out, distinct) if table == "factsales" else distinct_if(out, distinct)


class Warehouse:
    """A star-schema database in the session catalog, with the rows that loads set aside."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.database = database
        self.location = location

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "retail") -> "Warehouse":
        """A new, empty warehouse under the shared folder, with its tables created."""
        wh = cls(spark, f"{prefix}_{uuid.uuid4().hex[:10]}", run_dir(spark, f"{prefix}-warehouse"))
        wh.create()
        return wh

    @property
    def tables(self) -> VersionedTables:
        """The stored tables and their versions."""
        location = self.location or self.spark.catalog.getDatabase(self.database).locationUri
        return VersionedTables(self.spark, location, WAREHOUSE_TABLES, prepare_rows)

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def create(self) -> None:
        """Create the database and the empty tables if absent."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}{where}")
        self._show([t for t in STAR_SCHEMA if not self.exists(t)])

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.tables.read(table)

    def has_rows(self, table: str) -> bool:
        return self.exists(table) and not self.read(table).isEmpty()

    def publish(self, changes: dict[str, Change], notes: dict | None = None, base: Version | None = None) -> Version:
        """Apply changes to several tables in one step, binding columns by name. Rows may come from the
        tables themselves. A value that does not fit its type stops the load before that step."""
        version = self.tables.publish(changes, notes, base)
        self._show(changes)
        return version

    def _show(self, tables: Iterable[str]) -> None:
        stored = self.tables
        version = stored.current()
        for table in tables:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS {stored.select(table, version)}")

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace all rows of one table."""
        self.publish({table: Change("replace", df)})

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to one table."""
        self.publish({table: Change("append", df)})

    def truncate(self, table: str) -> None:
        """Leave a table without rows; its schema stays."""
        self.publish({table: Change("replace")})

    def register_kpi_views(self) -> DataFrame:
        """Store the eight KPI views in the database, and (re)register them in this session
        over the current tables; see :func:`register_kpi_views`. Keys are validated on load,
        so no de-duplication."""
        self.store_kpi_views()
        r = self.read
        return register_kpi_views(self.spark, r("factsales"), r("dimproduct"), r("dimstore"),
                                  r("dimdate"), dedupe=False)

    def store_kpi_views(self) -> None:
        """Store the KPI views in the database, replacing earlier ones, where every session of
        the catalog can read them. Each view reads all its tables in the version that is current now."""
        stored = self.tables
        version = stored.current()
        tables = ", ".join(f"{t} AS ({stored.select(t, version)})" for t in STAR_SCHEMA)
        for view, sql in KPI_VIEWS.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS WITH {tables} {sql}")


def view_totals(warehouse: Warehouse) -> DataFrame:
    """Rows, revenue and units of each stored KPI view, null where a view has no such total. The
    views are read by a new session."""
    reader = warehouse.spark.newSession()
    parts = []
    for view in KPI_VIEWS:
        rows = reader.table(warehouse.name(view))
        total = lambda c: F.sum(c) if c in rows.columns else F.lit(None)
        parts.append(rows.agg(F.count("*").alias("n_rows"), total("total_revenue").cast("decimal(30,2)").alias("total_revenue"),
                              total("total_quantity").cast("bigint").alias("total_quantity"))
                     .select(F.lit(view).alias("view_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_kpi_views(spark: SparkSession, sales: DataFrame, products: DataFrame,
                       stores: DataFrame, calendar: DataFrame, dedupe: bool = True) -> DataFrame:
    """Register the eight KPI views as temporary views named ``v_<kpi>``, replacing
    earlier ones. Returns ``(view_name, column_count)``; computing it selects from
    every view, so a view that fails to run fails here."""
    views = {
        "v_sales_by_region": kpis.sales_by_region(sales, stores, dedupe),
        "v_monthly_sales": kpis.monthly_sales(sales, calendar, dedupe),
        "v_weekly_sales": kpis.weekly_sales(sales, calendar, dedupe),
        "v_weekend_sales_comparison": kpis.weekend_sales_comparison(sales, calendar, dedupe),
        "v_product_performance": kpis.product_performance(sales, products, dedupe),
        "v_monthly_sales_by_category": kpis.monthly_sales_by_category(sales, calendar, products, dedupe),
        "v_top_region": kpis.top_region(sales, stores, dedupe),
        "v_profit_margin_by_product": kpis.profit_margin_by_product(products, dedupe),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("_rows"))
             .select(F.lit(name).alias("view_name"), F.lit(len(spark.table(name).columns)).alias("column_count"))
             for name in views]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_summary(warehouse: Warehouse, table: str) -> DataFrame:
    """``(table_name, row_count, column_count)`` of a warehouse table."""
    df = warehouse.read(table)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))


def column_summary(warehouse: Warehouse) -> DataFrame:
    """One row per column of the warehouse tables: its place, type, text limit and number of
    non-null values. Each table is read once."""
    parts = []
    for spec in STAR_SCHEMA.values():
        df = warehouse.read(spec.name)
        columns = F.array(*[F.struct(
            F.lit(place).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(spec.text_limits.get(f.name)).cast("int").alias("max_length"), F.col(f.name).alias("n_values"))
            for place, f in enumerate(df.schema.fields, 1)])
        parts.append(df.agg(*[F.count(c).alias(c) for c in df.columns])
                     .select(F.lit(spec.name).alias("table_name"), F.inline(columns)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- jobs over a source folder -------------------------------------------------------

def table_layout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales extract as a fact clustered by date, then store, and read it back."""
    wh = Warehouse.fresh(spark)
    wh.replace("factsales", read_table(spark, source_dir, "sales_extract"))
    return wh.read("factsales")


def kpi_views_register_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the KPI views over the raw extracts and list them."""
    t = {n: read_table(spark, source_dir, n) for n in ("sales_extract", "products", "stores", "calendar")}
    return register_kpi_views(spark, t["sales_extract"], t["products"], t["stores"], t["calendar"])

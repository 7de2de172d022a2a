"""Plan properties: no Python row UDFs or single-partition exchanges in the KPI and
check plans, scans that read only the needed columns, and results that do not depend
on how the input is partitioned."""

import contextlib
import io

import pytest

import tillroll.operators.kpis as kpis
import tillroll.operators.incremental as incremental
from tests.sql_check import normalized
from tillroll.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_late_sales_gathers_only_block_maxima(spark, sf001):
    # The running maximum's prefix is the one single-partition step; it sees one row
    # per block of lines, never the lines themselves.
    lines = plan_text(incremental.late_sales_report_job(spark, sf001)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Arguments: SinglePartition" in line]
    assert singles
    for i in singles:
        assert lines[i - 1].startswith("Input [2]: [_block")


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(kpis.daily_revenue_job(spark, sf001).select("dateid", "n_sales"))
    sales_scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert sales_scans and all("storename" not in s for s in sales_scans)
    text = plan_text(read_table(spark, sf001, "sales_extract").filter("storeid = 1001").select("revenue"))
    assert "PushedFilters: [IsNotNull(storeid), EqualTo(storeid,1001)]" in text
    assert "ReadSchema: struct<storeid:bigint,revenue:decimal(10,2)>" in text


@pytest.mark.parametrize("job", [kpis.sales_by_region, kpis.product_performance])
def test_kpis_do_not_depend_on_partitioning(spark, sf001, job):
    sales = read_table(spark, sf001, "sales_extract")
    other = read_table(spark, sf001, "stores" if job is kpis.sales_by_region else "products")
    a = job(sales.repartition(1), other.repartition(1)).collect()
    b = job(sales.repartition(23, "revenue"), other.repartition(5)).collect()
    assert normalized(a) == normalized(b)


def test_latest_row_does_not_depend_on_partitioning(spark, sf001):
    batch = read_table(spark, sf001, "sales_batch")
    a = incremental.latest_per_key(batch.repartition(1), "salesid").collect()
    b = incremental.latest_per_key(batch.repartition(31, "batch_line"), "salesid").collect()
    assert normalized(a) == normalized(b)


def test_top_k_per_group_matches_a_full_sort(spark):
    # Made-up rows: one group holds most rows, with ties on the score.
    from pyspark.sql import functions as F
    from tillroll.operators.common import top_k_per_group
    df = spark.range(0, 20000).selectExpr("IF(id % 10 = 0, id % 7, 99) AS g", "id % 37 AS score", "id")
    order = [F.desc("score"), F.asc("id")]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 5, spread=16)
                 .select("g", "rank", "id").collect())
    rows = sorted(df.collect(), key=lambda r: (r.g, -r.score, r.id))
    want, seen = [], {}
    for r in rows:
        seen[r.g] = seen.get(r.g, 0) + 1
        if seen[r.g] <= 5:
            want.append((r.g, seen[r.g], r.id))
    assert got == sorted(want)

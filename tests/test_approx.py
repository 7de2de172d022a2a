import bisect

import pytest

from tests.sql_check import run_sql
from tillroll.operators import approx


def _rank_range(sorted_vals, v):
    """1-based ranks held by value v in ascending order."""
    lo = bisect.bisect_left(sorted_vals, v)
    hi = bisect.bisect_right(sorted_vals, v)
    return lo + 1, hi


def _within(sorted_vals, v, q, tol):
    n = len(sorted_vals)
    lo, hi = _rank_range(sorted_vals, v)
    return lo <= hi and hi >= q * n - tol * n and lo <= q * n + tol * n


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_quartiles_are_data_values_near_their_rank(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    row = approx.approx_quantity_quartiles_job(spark, source).collect()
    _, vals = run_sql(source, "SELECT qtysold FROM sales_extract WHERE qtysold IS NOT NULL ORDER BY 1")
    vals = [v[0] for v in vals]
    assert len(row) == 1
    for q, v in zip((0.25, 0.5, 0.75), row[0]):
        assert _within(vals, v, q, 0.01)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_distinct_products_per_store_error(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    got = {r.storeid: r.n_products for r in approx.approx_distinct_products_by_store_job(spark, source).collect()}
    _, exact = run_sql(source, "SELECT storeid, count(DISTINCT productid) FROM sales_extract "
                               "WHERE storeid IS NOT NULL GROUP BY storeid")
    exact = dict(exact)
    assert set(got) == set(exact)
    ok = sum(1 for k, e in exact.items()
             if (abs(got[k] - e) <= 1 if e < 20 else abs(got[k] - e) <= 0.05 * e))
    assert ok >= 0.95 * len(exact)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_heavy_hitters_bounds(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    got = {r.productid: r.n_lines for r in approx.approx_top_products_job(spark, source).collect()}
    _, counts = run_sql(source, "SELECT productid, count(*) FROM sales_extract GROUP BY productid")
    n = sum(c for _, c in counts)
    exact = {p: c for p, c in counts if p is not None}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert exact[p] - 0.005 * n <= est <= exact[p]


def test_heavy_hitters_with_many_partitions(spark):
    # Made-up keys: one key holds a third of the rows, spread over many partitions.
    hot = spark.range(0, 30000).selectExpr("CAST(7 AS BIGINT) AS productid")
    cold = spark.range(0, 60000).selectExpr("id % 5000 AS productid")
    df = hot.unionByName(cold).repartition(16)
    got = {r.productid: r.n_lines for r in approx.approx_top_products(df).collect()}
    assert 30000 - 0.005 * 90000 <= got[7] <= 30012
    assert all(p == 7 or c <= 12 for p, c in got.items())


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_median_revenue_by_region(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    got = {r.region: r.median_revenue for r in approx.approx_revenue_median_by_region_job(spark, source).collect()}
    _, rows = run_sql(source, "WITH s AS (SELECT DISTINCT * FROM sales_extract), st AS (SELECT DISTINCT * FROM stores) "
                              "SELECT st.region, s.revenue FROM s JOIN st ON s.storeid = st.storeid "
                              "WHERE s.revenue IS NOT NULL")
    by_region = {}
    for region, rev in rows:
        by_region.setdefault(region, []).append(rev)
    assert set(got) == set(by_region)
    for region, vals in by_region.items():
        vals.sort()
        assert _within(vals, got[region], 0.5, 0.01)


def test_median_with_a_hot_store(spark):
    # Made-up lines: one store holds a third of them, spread over many partitions.
    hot = spark.range(0, 40000).selectExpr("id AS salesid", "1 AS storeid", "CAST(id % 997 AS DECIMAL(10,2)) AS revenue")
    cold = spark.range(40000, 120000).selectExpr("id AS salesid", "2 + id % 50 AS storeid",
                                                 "CAST(id % 313 AS DECIMAL(10,2)) AS revenue")
    sales = hot.unionByName(cold).repartition(16)
    stores = spark.range(1, 52).selectExpr("id AS storeid", "IF(id = 1, 'Online', 'North') AS region")
    got = {r.region: r.median_revenue for r in approx.approx_revenue_median_by_region(sales, stores).collect()}
    for region, cond in (("Online", "storeid = 1"), ("North", "storeid > 1")):
        vals = sorted(r.revenue for r in sales.filter(cond).select("revenue").collect())
        assert _within(vals, got[region], 0.5, 0.01)

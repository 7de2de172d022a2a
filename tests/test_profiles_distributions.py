import math
import re

import numpy as np
import pytest

from tests.sql_check import assert_same, run_sql
from tillroll.operators import distribution, distribution_sql, profiling, profiling_sql

CASES = {
    "profile_shape": (profiling.profile_shape_job, profiling_sql.PROFILE_SHAPE_SQL),
    "profile_nulls": (profiling.profile_nulls_job, profiling_sql.PROFILE_NULLS_SQL),
    "profile_hidden_nulls": (profiling.profile_hidden_nulls_job, profiling_sql.PROFILE_HIDDEN_NULLS_SQL),
    "profile_duplicates": (profiling.profile_duplicates_job, profiling_sql.PROFILE_DUPLICATES_SQL),
    "profile_head": (profiling.profile_head_job, profiling_sql.PROFILE_HEAD_SQL),
    "city_consistency": (profiling.city_consistency_job, profiling_sql.CITY_CONSISTENCY_SQL),
    "quality_scorecard": (profiling.quality_scorecard_job, profiling_sql.QUALITY_SCORECARD_SQL),
    "revenue_by_city": (distribution.revenue_by_city_job, distribution_sql.REVENUE_BY_CITY_SQL),
    "revenue_by_month": (distribution.revenue_by_month_job, distribution_sql.REVENUE_BY_MONTH_SQL),
    "revenue_histogram": (distribution.revenue_histogram_job, distribution_sql.REVENUE_HISTOGRAM_SQL),
    "quantity_boxplot": (distribution.quantity_boxplot_job, distribution_sql.QUANTITY_BOXPLOT_SQL),
    "quantity_outlier_rows": (distribution.quantity_outlier_rows_job, distribution_sql.QUANTITY_OUTLIER_ROWS_SQL),
    "top_products": (distribution.top_products_job, distribution_sql.TOP_PRODUCTS_SQL),
}
ORDERED = {"revenue_by_city", "revenue_by_month", "revenue_histogram", "top_products", "profile_head"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, dataset):
    source = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    assert_same(job(spark, source), source, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_revenue_kde_matches_brute_force(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    got = distribution.revenue_kde_job(spark, source).collect()
    _, rows = run_sql(source, "SELECT CAST(revenue AS DOUBLE) FROM sales_extract WHERE revenue IS NOT NULL")
    x = np.array([r[0] for r in rows])
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-1 / 5)
    grid = np.linspace(x.min(), x.max(), 200)
    dens = np.array([np.exp(-0.5 * ((g - x) / h) ** 2).sum() for g in grid]) / (n * h * math.sqrt(2 * math.pi))
    assert [r.point for r in got] == list(range(1, 201))
    assert np.allclose([r.x for r in got], grid, rtol=1e-12, atol=1e-9)
    assert np.allclose([r.density for r in got], dens, rtol=1e-9, atol=1e-300)


def test_revenue_kde_needs_spread(spark):
    # Made-up lines for the test: one value repeated has no spread, so no curve.
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "salesid long, revenue double")
    assert distribution.revenue_kde(df.selectExpr("salesid", "CAST(revenue AS DECIMAL(10,2)) AS revenue")).count() == 0


def test_histogram_constant_column_and_edges(spark):
    # Made-up revenues: a constant column uses [x - 0.5, x + 0.5].
    df = spark.createDataFrame([("3.00",), ("3.00",), (None,)], "r string").selectExpr(
        "CAST(r AS DECIMAL(10,2)) AS revenue")
    rows = distribution.revenue_histogram(df).collect()
    assert len(rows) == 30 and sum(r.n for r in rows) == 2
    assert rows[0].bin_start == pytest.approx(2.5) and rows[-1].bin_end == pytest.approx(3.5)
    assert [r.bin for r in rows if r.n] == [16]


def test_repeats_are_counted_after_rows_are_dealt(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "a"), (None, "a"), (None, "a"), (2, "a")], "k bigint, t string")
    counted = profiling.duplicate_count(rows)
    assert counted.collect()[0].n_duplicates == 3
    # From the source upwards, the first step that moves rows comes before the first that groups them.
    steps = re.findall("HashAggregate|Exchange", counted._jdf.queryExecution().sparkPlan().toString())
    assert steps[-1] == "Exchange"

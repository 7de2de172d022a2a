import pytest

from tests.sql_check import assert_same
from tillroll.operators import kpis, kpis_sql

CASES = {
    "sales_by_region": (kpis.sales_by_region_job, kpis_sql.SALES_BY_REGION_SQL),
    "monthly_sales": (kpis.monthly_sales_job, kpis_sql.MONTHLY_SALES_SQL),
    "weekly_sales": (kpis.weekly_sales_job, kpis_sql.WEEKLY_SALES_SQL),
    "weekend_sales_comparison": (kpis.weekend_sales_comparison_job, kpis_sql.WEEKEND_SALES_COMPARISON_SQL),
    "product_performance": (kpis.product_performance_job, kpis_sql.PRODUCT_PERFORMANCE_SQL),
    "monthly_sales_by_category": (kpis.monthly_sales_by_category_job, kpis_sql.MONTHLY_SALES_BY_CATEGORY_SQL),
    "top_region": (kpis.top_region_job, kpis_sql.TOP_REGION_SQL),
    "profit_margin_by_product": (kpis.profit_margin_by_product_job, kpis_sql.PROFIT_MARGIN_BY_PRODUCT_SQL),
    "sales_by_region_month": (kpis.sales_by_region_month_job, kpis_sql.SALES_BY_REGION_MONTH_SQL),
    "store_performance": (kpis.store_performance_job, kpis_sql.STORE_PERFORMANCE_SQL),
    "daily_revenue": (kpis.daily_revenue_job, kpis_sql.DAILY_REVENUE_SQL),
    "category_weekend_mix": (kpis.category_weekend_mix_job, kpis_sql.CATEGORY_WEEKEND_MIX_SQL),
    "top_products_per_category": (kpis.top_products_per_category_job, kpis_sql.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "year_over_year_monthly": (kpis.year_over_year_monthly_job, kpis_sql.YEAR_OVER_YEAR_MONTHLY_SQL),
    "revenue_by_standard_city": (kpis.revenue_by_standard_city_job, kpis_sql.REVENUE_BY_STANDARD_CITY_SQL),
    "unsold_products": (kpis.unsold_products_job, kpis_sql.UNSOLD_PRODUCTS_SQL),
    "store_top_by_region": (kpis.store_top_by_region_job, kpis_sql.STORE_TOP_BY_REGION_SQL),
    "gross_profit_by_category": (kpis.gross_profit_by_category_job, kpis_sql.GROSS_PROFIT_BY_CATEGORY_SQL),
    "category_share_by_region": (kpis.category_share_by_region_job, kpis_sql.CATEGORY_SHARE_BY_REGION_SQL),
    "region_revenue_share": (kpis.region_revenue_share_job, kpis_sql.REGION_REVENUE_SHARE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_kpi_matches_expected_sql(spark, request, name, dataset):
    source = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    assert_same(job(spark, source), source, sql)

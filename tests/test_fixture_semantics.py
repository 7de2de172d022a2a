"""Semantics on a small hand-made retail fixture: rounding ties, a zero price, a
negative margin, an unsold product, city aliases and padding, an unknown city, a null
region, ISO weeks across year ends, an impossible date, a null store key, a changed
re-sent key and a repeated new key. All rows are made up for these tests."""

from decimal import Decimal as D

import pytest

from tillroll.operators import cleaning, distribution, incremental, kpis, profiling

PRODUCTS = [(1, "Tea", "Food", "Drinks", "1.75", "2.00"), (2, "Bread", "Food", "Bakery", "0.60", "1.00"),
            (3, "Sample", "Home", "Care", "0.50", "0.00"), (4, "Lamp", "Home", "Light", "9.00", "8.00"),
            (5, "Vase", "Home", "Decor", "1.71", "2.00")]
STORES = [(10, "Central", "Athens", "South"), (11, "Harbour", "Athina", "South"),
          (12, "Tower", " athens ", "North"), (13, "Lake", "Atlantis", None)]
LOOKUP = [("Athens", "Athens"), ("Athina", "Athens"), ("Salonika", "Thessaloniki")]
CALENDAR = [(20230101, "2023-01-01", 2023, 1, 1, 1, "Sunday"), (20230102, "2023-01-02", 2023, 1, 1, 2, "Monday"),
            (20230230, "2023-02-30", 2023, 1, 2, 30, None), (20231231, "2023-12-31", 2023, 4, 12, 31, "Sunday"),
            (20240106, "2024-01-06", 2024, 1, 1, 6, "Saturday"), (20241230, "2024-12-30", 2024, 4, 12, 30, "Monday")]
SALES = [(100, 20230101, 1, 10, 2, "4.00"), (101, 20230102, 2, 11, 3, "3.00"), (102, 20231231, 4, 12, 1, "8.00"),
         (103, 20240106, 1, 12, 1, "2.00"), (104, 20241230, 3, 13, 40, "0.00"), (105, 20240106, 2, 10, 3, "3.00"),
         (106, 20230102, 2, None, 1, "1.00")]
BATCH = [(100, "20230101", 1, 10, 2, "99.00", 1, 1), (107, "20240106", 1, 10, 1, "2.00", 1, 2),
         (107, "20240106.0", 1, 10, 3, "6.00", 1, 3)]


@pytest.fixture(scope="module")
def t(spark):
    def frame(rows, schema, money=()):
        df = spark.createDataFrame(rows, schema)
        for c in money:
            df = df.withColumn(c, df[c].cast("decimal(10,2)"))
        return df
    return {
        "products": frame(PRODUCTS, "productid long, productname string, category string, subcategory string, "
                                    "costprice string, saleprice string", ("costprice", "saleprice")),
        "stores": frame(STORES, "storeid long, storename string, city string, region string"),
        "lookup": frame(LOOKUP, "rawcity string, standardcity string"),
        "calendar": frame(CALENDAR, "dateid long, date string, year int, quarter int, month int, day int, "
                                    "weekday string"),
        "sales": frame(SALES, "salesid long, dateid long, productid long, storeid long, qtysold int, "
                              "revenue string", ("revenue",)),
        "batch": frame(BATCH, "salesid long, dateid string, productid long, storeid long, qtysold int, "
                              "revenue string, batch_id int, batch_line long", ("revenue",)),
    }


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_city_standardization(t):
    std = cleaning.standardize_city(t["stores"], t["lookup"])
    assert rows(std, "storeid", "city") == sorted([(10, "Athens"), (11, "Athens"), (12, None), (13, None)], key=repr)
    assert rows(cleaning.unmapped_cities(std), "storeid") == [(12,), (13,)]
    assert [r.city for r in profiling.city_consistency(t["stores"], t["lookup"]).collect()] == ["atlantis"]


def test_calendar_flags(t):
    cal = cleaning.enrich_calendar(t["calendar"]).collect()
    got = {r.dateid: (r.weeknumber, r.isweekend) for r in cal}
    assert [got[d[0]] for d in CALENDAR] == [(52, True), (1, False), (None, False), (52, True), (1, True),
                                            (1, False)]
    assert [r.dateid for r in cleaning.invalid_dates(t["calendar"]).collect()] == [20230230]


def test_dashboard_views(t):
    s, st, cal, p = t["sales"], t["stores"], t["calendar"], t["products"]
    assert rows(kpis.sales_by_region(s, st), "region", "total_revenue", "total_quantity") == sorted(
        [("North", D("10.00"), 2), ("South", D("10.00"), 8), (None, D("0.00"), 40)], key=repr)
    assert rows(kpis.monthly_sales(s, cal), "year", "month", "first_week_of_month", "last_week_of_month",
                "total_revenue", "total_quantity") == sorted(
        [(2023, 1, 1, 52, D("8.00"), 6), (2023, 12, 52, 52, D("8.00"), 1), (2024, 1, 1, 1, D("5.00"), 4),
         (2024, 12, 1, 1, D("0.00"), 40)], key=repr)
    assert rows(kpis.weekly_sales(s, cal), "year", "weeknumber", "total_revenue", "total_quantity") == sorted(
        [(2023, 1, D("4.00"), 4), (2023, 52, D("12.00"), 3), (2024, 1, D("5.00"), 44)], key=repr)
    ordered = [(r.isweekend, r.month, r.total_revenue, r.total_quantity)
               for r in kpis.weekend_sales_comparison(s, cal).collect()]
    assert ordered == [(True, 1, D("9.00"), 6), (False, 1, D("4.00"), 4), (True, 12, D("8.00"), 1),
                       (False, 12, D("0.00"), 40)]
    assert rows(kpis.product_performance(s, p), "productid", "total_revenue", "total_quantity",
                "avg_profit_margin") == [(1, D("6.00"), 3, D("0.13")), (2, D("7.00"), 7, D("0.40")),
                                         (3, D("0.00"), 40, None), (4, D("8.00"), 1, D("-0.13"))]
    assert rows(kpis.monthly_sales_by_category(s, cal, p), "year", "month", "category", "subcategory",
                "total_revenue", "total_quantity") == sorted(
        [(2023, 1, "Food", "Bakery", D("4.00"), 4), (2023, 1, "Food", "Drinks", D("4.00"), 2),
         (2023, 12, "Home", "Light", D("8.00"), 1), (2024, 1, "Food", "Bakery", D("3.00"), 3),
         (2024, 1, "Food", "Drinks", D("2.00"), 1), (2024, 12, "Home", "Care", D("0.00"), 40)], key=repr)
    assert [tuple(r) for r in kpis.top_region(s, st).collect()] == [("North", D("10.00"))]
    assert rows(kpis.profit_margin_by_product(p), "productid", "profit_margin") == [
        (1, D("0.13")), (2, D("0.40")), (3, None), (4, D("-0.13")), (5, D("0.15"))]


def test_null_revenue_region_ranks_first(spark, t):
    # A made-up store whose only sale has no revenue: its null total ranks above numbers.
    extra_store = spark.createDataFrame([(14, "Pier", "Athens", "West")], t["stores"].schema)
    extra_sale = spark.createDataFrame([(108, 20230101, 1, 14, 1, None)], t["sales"].schema)
    top = kpis.top_region(t["sales"].unionByName(extra_sale), t["stores"].unionByName(extra_store)).collect()
    assert [tuple(r) for r in top] == [("West", None)]


def test_exploration_tables(t):
    s, st, cal = t["sales"], t["stores"], t["calendar"]
    assert [(r.city, r.revenue) for r in distribution.revenue_by_city(s, st).collect()] == [
        (" athens ", D("10.00")), ("Athens", D("7.00")), ("Athina", D("3.00")), ("Atlantis", D("0.00"))]
    hist = {r.bin: r.n for r in distribution.revenue_histogram(s).collect()}
    assert {b: n for b, n in hist.items() if n} == {1: 1, 4: 1, 8: 1, 12: 2, 16: 1, 30: 1}
    box = distribution.quantity_boxplot(s).collect()[0]
    assert (box.q1, box.median, box.q3, box.lower_whisker, box.upper_whisker, box.n_outliers) == (
        1.0, 2.0, 3.0, 1, 3, 1)
    assert [r.qtysold for r in distribution.quantity_outlier_rows(s).collect()] == [40]
    assert [(r.productid, r.revenue) for r in distribution.top_products(s).collect()] == [
        (4, D("8.00")), (2, D("7.00")), (1, D("6.00")), (3, D("0.00"))]
    assert [(r.month, r.revenue) for r in distribution.revenue_by_month(s, cal).collect()] == [
        (1, D("13.00")), (12, D("8.00"))]


def test_incremental_semantics(t):
    s, b = t["sales"], t["batch"]
    new = incremental.new_rows(b, s, "salesid")
    assert sorted(r.batch_line for r in new.rows.collect()) == [2, 3]
    assert new.skipped.collect()[0].skipped == 1
    insert_only = s.unionByName(incremental.sales_batch_latest(b).filter("valid")
                                .join(s.select("salesid"), "salesid", "left_anti").select(*s.columns))
    assert insert_only.count() == 8
    assert sum(r.revenue for r in insert_only.collect()) == D("27.00")
    merged = incremental.sales_upsert(s, b).collect()
    assert len(merged) == 8 and sum(r.revenue for r in merged) == D("122.00")
    assert {r.salesid: r.revenue for r in merged}[107] == D("6.00")
    audit = {r.batch_line: (r.changed, r.n_loaded_rows) for r in incremental.batch_change_audit(s, b).collect()}
    assert audit == {1: (True, 1)}

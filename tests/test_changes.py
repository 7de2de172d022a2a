"""Loads that publish several tables at once, product history, restatements, intake and city suggestions.
Rows written here are made up for the tests."""

import os
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same, normalized
from tillroll.operators import city_suggestions, history, restatements
from tillroll.session import run_dir, shared_dir
from tillroll.sources.tables import read_table
from tillroll.streaming import intake


def stores(spark, *rows):
    return spark.createDataFrame(list(rows), "storeid string, storename string, city string, region string")


def test_history_does_not_depend_on_the_order_of_deliveries(spark, sf001):
    lines = read_table(spark, sf001, "product_changes")
    stored = history.ProductHistory(spark, run_dir(spark, "test-history"))
    for part in (2, 0, 1, 0):
        stored.add(lines.where(F.col("change_line") % 3 == part))
    assert_same(stored.read(), sf001, history.DIMENSION_HISTORY_SQL)


def test_late_line_splits_and_joins_versions(spark):
    columns = "productid long, productname string, category string, subcategory string, costprice decimal(10,2), saleprice decimal(10,2), changed_on date, change_line long"
    line = lambda name, day, n: (1, name, None, None, None, None, date(2024, 1, day), n)
    stored = history.ProductHistory(spark, run_dir(spark, "test-history"))
    spans = lambda: [(r.productname, r.valid_from.day, r.valid_to and r.valid_to.day) for r in stored.read().orderBy("version").collect()]
    stored.add(spark.createDataFrame([line("a", 1, 1), line("a", 9, 2)], columns))
    assert spans() == [("a", 1, None)]
    stored.add(spark.createDataFrame([line("b", 5, 3)], columns))
    assert spans() == [("a", 1, 5), ("b", 5, 9), ("a", 9, None)]
    stored.add(spark.createDataFrame([line("a", 5, 4)], columns))
    assert spans() == [("a", 1, None)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_city_suggestions_equal_a_comparison_of_all_pairs(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    lookup = [tuple(r) for r in read_table(spark, source, "cities_lookup").collect()]
    typed = {}
    for table in ("stores", "store_changes"):
        for r in read_table(spark, source, table).collect():
            typed.setdefault(r.city, set()).add(r.storeid)
    expected = []
    for city in set(typed) - {raw for raw, _ in lookup} - {None}:
        near = min((distance(city.strip().lower(), raw.strip().lower()), std) for raw, std in lookup if raw is not None and std is not None)
        expected.append((city, near[1] if near[0] <= 2 else None, near[0] if near[0] <= 2 else None, len(typed[city])))
    got = [tuple(r) for r in city_suggestions.city_lookup_suggestions_job(spark, source).collect()]
    assert normalized(got) == normalized(expected)


def test_intake_takes_every_line_once_across_stops(spark, sf001, monkeypatch):
    shared_dir(spark)
    lines, folder = read_table(spark, sf001, "sales_intake"), run_dir(spark, f"test-intake-{uuid.uuid4().hex[:6]}")
    masters = [read_table(spark, sf001, t) for t in ("calendar", "products", "stores")]
    taken = intake.SalesIntake(spark, run_dir(spark, "test-intake"))
    lines.where("intake_line % 2 = 0").write.parquet(folder)
    switch = intake.VersionedTables._switch

    def stop_afterwards(*args):
        switch(*args)
        raise RuntimeError("stopped after publishing")
    with monkeypatch.context() as patched:
        patched.setattr(intake.VersionedTables, "_switch", stop_afterwards)
        with pytest.raises(Exception, match="stopped after publishing"):
            taken.run(intake.read_intake(spark, folder), *masters)
    lines.where("intake_line % 2 = 1").write.mode("append").parquet(folder)
    for _ in range(2):
        taken.run(intake.read_intake(spark, folder), *masters)
    assert_same(taken.tables.read("quarantine"), sf001, intake.STREAM_INTAKE_QUARANTINE_SQL)
    aside = taken.tables.read("quarantine").select("intake_line").distinct().count()
    assert taken.tables.read("factsales").count() == lines.count() - aside


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")

"""KPI views stored in the warehouse database, the way from CSV files to them, and the sales cube."""

import csv

import pytest

from tests.sql_check import assert_same
from tests.test_fixture_semantics import CALENDAR, LOOKUP, PRODUCTS, SALES, STORES
from tillroll.operators import cube

HEADERS = {
    "products": "ProductID ProductName Category SubCategory CostPrice SalePrice",
    "stores": "StoreID StoreName City Region",
    "cities_lookup": "RawCity StandardCity",
    "calendar": "DateID Date Year Quarter Month Day Weekday",
    "sales": "SalesID DateID ProductID StoreID QtySold Revenue",
}


@pytest.fixture()
def raw_files(tmp_path):
    """Five CSV files of made-up rows; one name has a line break, one is a missing-value token."""
    first, second, *others = PRODUCTS
    products = [(first[0], "Tea\nloose", *first[2:]), (second[0], "N/A", *second[2:]), *others]
    rows = {"products": products, "stores": STORES, "cities_lookup": LOOKUP, "calendar": CALENDAR, "sales": SALES}
    paths = {}
    for name, header in HEADERS.items():
        paths[name] = str(tmp_path / f"{name}.csv")
        with open(paths[name], "w", newline="", encoding="utf-8") as f:
            csv.writer(f).writerows([header.split(), *rows[name]])
    return paths


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_sales_cube_matches_expected_sql(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    assert_same(cube.sales_cube_job(spark, source), source, cube.SALES_CUBE_SQL)

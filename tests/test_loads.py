"""Accepted and rejected loads on a small hand-made star schema (made up for these
tests): full load, KPI views over the warehouse, incremental load and its rerun."""

import os
import re
import uuid
from decimal import Decimal as D

import pytest

from tests.test_fixture_semantics import BATCH, CALENDAR, PRODUCTS, SALES, STORES, LOOKUP
from tillroll.session import shared_dir


@pytest.fixture()
def raw(spark):
    def frame(rows, schema, money=()):
        df = spark.createDataFrame(rows, schema)
        for c in money:
            df = df.withColumn(c, df[c].cast("decimal(10,2)"))
        return df
    return {
        "products": frame(PRODUCTS, "productid long, productname string, category string, subcategory string, "
                                    "costprice string, saleprice string", ("costprice", "saleprice")),
        "stores": frame(STORES, "storeid long, storename string, city string, region string"),
        "cities_lookup": frame(LOOKUP, "rawcity string, standardcity string"),
        "calendar": frame(CALENDAR, "dateid long, date string, year int, quarter int, month int, day int, "
                                    "weekday string"),
        "sales": frame(SALES, "salesid long, dateid long, productid long, storeid long, qtysold int, "
                              "revenue string", ("revenue",)),
        "sales_batch": frame(BATCH, "salesid long, dateid string, productid long, storeid long, qtysold int, "
                                    "revenue string, batch_id int, batch_line long", ("revenue",)),
        "products_batch": frame([(6, "Cup", "Home", "Kitchen", "1.00", "2.50", 1),
                                 (1, "Tea", "Food", "Drinks", "1.75", "2.20", 2)],
                                "productid long, productname string, category string, subcategory string, "
                                "costprice string, saleprice string, batch_line long",
                                ("costprice", "saleprice")),
    }


def _folder(spark, name):
    return os.path.join(shared_dir(spark), f"test-{name}-{uuid.uuid4().hex[:8]}")


def test_conform_binds_by_name_and_rejects_misfits(spark):
    from tillroll.plans.warehouse import conform
    from tillroll.schemas import DIM_STORE, FACT_SALES
    # Made-up rows: columns in reverse order, one omitted.
    df = spark.createDataFrame([("North", "Oslo", 7)], "region string, city string, storeid long")
    out = conform(df, DIM_STORE).collect()
    assert out[0].asDict() == {"storeid": 7, "storename": None, "city": "Oslo", "region": "North"}
    money = spark.createDataFrame([(1, "12.345")], "salesid long, revenue string")
    assert conform(money, FACT_SALES).collect()[0].revenue == D("12.35")
    bad = spark.createDataFrame([(1, "lots")], "salesid long, revenue string")
    with pytest.raises(Exception, match="does not fit"):
        conform(bad, FACT_SALES).collect()
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1, 2)], "salesid long, extra int"), FACT_SALES)

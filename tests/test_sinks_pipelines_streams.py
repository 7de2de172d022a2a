import pytest
from tillroll.operators.cleaning import lowercase_columns
from tillroll.sources.tables import read_table


def test_lowercase_columns_keeps_values(spark, odd):
    stores = read_table(spark, odd, "stores")
    out = lowercase_columns(stores.toDF("StoreID", "StoreName", "City", "Region"))
    assert out.columns == ["storeid", "storename", "city", "region"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, stores.collect()), key=repr)

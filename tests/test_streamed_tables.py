"""Streams over tables that are folders of several files, as Spark writes them."""

import pytest

from tillroll.schemas import FACT_SALES
from tillroll.streaming import deliveries, intake


@pytest.fixture
def source(spark, tmp_path):
    """One loaded sale in a store of region North; sale 1 comes again and sales 2 to 4 are new."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))

    fact = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SALES.schema)
    write("sales_extract", [(1, 20250101, 5, 7, 1, None)], fact)
    lines = [(n, "20250101", 5, 7, n, None) for n in (1, 2, 3, 4)]
    texts = fact.replace("dateid bigint", "dateid string")
    write("sales_batch", [(*line, 1, i) for i, line in enumerate(lines)], f"{texts}, batch_id int, batch_line bigint")
    write("sales_intake", [(*line[:2], 6, *line[3:], i) for i, line in enumerate(lines)], f"{texts}, intake_line bigint")
    write("stores", [(7, "Shop", "Town", "North")], "storeid bigint, storename string, city string, region string")
    write("products", [(5,)], "productid bigint")
    write("calendar", [(20250101,)], "dateid bigint")
    return str(tmp_path)


def test_deliveries_in_several_files_are_loaded(spark, source):
    loaded = deliveries.sales_batch_stream_load_job(spark, source)
    assert sorted(r.salesid for r in loaded.collect()) == [2, 3, 4]
    merged = deliveries.sales_batch_stream_upsert_job(spark, source)
    assert sorted(r.salesid for r in merged.collect()) == [1, 2, 3, 4]
    assert [(r.region, r.total_quantity) for r in deliveries.region_totals_stream_job(spark, source).collect()] == [("North", 10)]


def test_intake_in_several_files_is_judged(spark, source):
    aside = intake.stream_intake_quarantine_job(spark, source).collect()
    assert sorted((r.salesid, r.reason) for r in aside) == [(n, "unknown product") for n in (1, 2, 3, 4)]

import os
import uuid

import pytest

from tests.sql_check import assert_same
from tillroll.operators.incremental import drop_loaded_keys, sales_batch_latest
from tillroll.schemas import SALES_COLUMNS
from tillroll.session import shared_dir
from tillroll.sources.tables import read_table
from tillroll.streaming import deliveries, deliveries_sql


def _root(spark, name):
    return os.path.join(shared_dir(spark), f"test-{name}-{uuid.uuid4().hex[:8]}")


def _split_deliveries(spark, source, folder):
    batch = read_table(spark, source, "sales_batch")
    ids = [r.batch_id for r in batch.select("batch_id").distinct().orderBy("batch_id").collect()]
    for b in ids:
        batch.filter(f"batch_id = {b}").coalesce(1).write.parquet(f"{folder}/delivery={b:03d}")
    return ids


@pytest.mark.parametrize("mode,sql", [("append_new", deliveries_sql.SALES_BATCH_STREAM_LOAD_SQL),
                                      ("upsert", deliveries_sql.SALES_BATCH_STREAM_UPSERT_SQL)])
def test_stream_restart_resumes_without_repeats(spark, sf001, mode, sql):
    staging = _root(spark, "deliveries")
    _split_deliveries(spark, sf001, staging)
    landing = _root(spark, "landing")
    root = _root(spark, "stream")
    cp = root + "/_checkpoint"
    extract = read_table(spark, sf001, "sales_extract")
    files = sorted(p for p in os.listdir(staging) if p.startswith("delivery="))
    os.makedirs(landing)
    # First run sees three deliveries, the restart sees all of them.
    for part in files[:3]:
        os.symlink(os.path.join(staging, part), os.path.join(landing, part))
    stream = deliveries.read_deliveries(spark, landing, file_glob="*.parquet")
    deliveries.stream_sales_load(spark, stream, extract, root, cp, mode=mode)
    for part in files[3:]:
        os.symlink(os.path.join(staging, part), os.path.join(landing, part))
    stream = deliveries.read_deliveries(spark, landing, file_glob="*.parquet")
    fact = deliveries.stream_sales_load(spark, stream, extract, root, cp, mode=mode)
    if mode == "append_new":
        out = drop_loaded_keys(fact.latest_appended().select(*SALES_COLUMNS), fact.base_keys())
    else:
        out = fact.read("upsert")
    assert_same(out, sf001, sql)


def test_region_totals_stream_restart(spark, sf001):
    staging = _root(spark, "deliveries")
    _split_deliveries(spark, sf001, staging)
    landing = _root(spark, "landing")
    root = _root(spark, "totals")
    cp = root + "/_checkpoint"
    extract = read_table(spark, sf001, "sales_extract")
    stores = read_table(spark, sf001, "stores")
    files = sorted(p for p in os.listdir(staging) if p.startswith("delivery="))
    os.makedirs(landing)
    for part in files[:4]:
        os.symlink(os.path.join(staging, part), os.path.join(landing, part))
    deliveries.stream_region_totals(spark, deliveries.read_deliveries(spark, landing, file_glob="*.parquet"),
                                    extract, stores, root, cp)
    first_four = deliveries_sql.REGION_TOTALS_STREAM_SQL.replace(
        "FROM sales_batch", "FROM (SELECT * FROM sales_batch WHERE batch_id <= 4) sales_batch")
    assert_same(deliveries.read_region_totals(spark, root), sf001, first_four)
    for part in files[4:]:
        os.symlink(os.path.join(staging, part), os.path.join(landing, part))
    deliveries.stream_region_totals(spark, deliveries.read_deliveries(spark, landing, file_glob="*.parquet"),
                                    extract, stores, root, cp)
    assert_same(deliveries.read_region_totals(spark, root), sf001, deliveries_sql.REGION_TOTALS_STREAM_SQL)

"""Incremental operators: delta detection against loaded keys, latest-row-wins
resolution, upserts, and reports on the delivery feed.

Incoming batches carry ``batch_line``, their position in arrival order; "the latest
row" of a key is its row with the largest ``batch_line``. It is picked with
``max_by`` in a grouped aggregation, which combines map-side, so a key repeated many
times never forms a large group. Loaded keys are compared by anti- and semi-joins of
distinct keys; no key set is ever collected on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import dateid_to_day, with_dateid_as_long
from tillroll.operators.common import distinct_if
from tillroll.schemas import PRODUCT_COLUMNS, SALES_COLUMNS
from tillroll.sources.tables import read_table


def existing_keys(table: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys already loaded."""
    return table.select(key).filter(F.col(key).isNotNull()).distinct()


def loaded_hits(rows: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """The distinct keys of ``rows`` that ``loaded`` also holds.

    An incoming batch is small next to what is loaded, so its distinct keys are
    joined to the loaded key column as it is: Spark broadcasts the batch's keys while
    they are small and streams the loaded column past them, instead of shuffling (or
    de-duplicating) every loaded key. Only the matches, at most one per incoming key,
    are de-duplicated."""
    return rows.select(key).distinct().join(loaded.select(key), key).distinct()


def drop_loaded_keys(rows: DataFrame, loaded: DataFrame, key: str = "salesid") -> DataFrame:
    """Drop rows whose key ``loaded`` holds (see :func:`loaded_hits`)."""
    return rows.join(loaded_hits(rows, loaded, key), key, "left_anti")


@dataclass
class NewRows:
    """Incoming rows with unseen keys, and a one-row frame counting the skipped ones."""
    rows: DataFrame
    skipped: DataFrame


def new_rows(batch: DataFrame, loaded: DataFrame, key: str) -> NewRows:
    """Keep incoming rows whose key is not loaded; repeats of a new key all survive.

    The batch's keys are matched against the loaded ones first (:func:`loaded_hits`);
    both outputs are joins with those matches only."""
    hits = loaded_hits(batch, loaded, key)
    kept = batch.join(hits, key, "left_anti")
    skipped = batch.join(hits, key, "left_semi").agg(F.count(F.lit(1)).alias("skipped"))
    return NewRows(kept, skipped)


def latest_per_key(batch: DataFrame, key: str, order: str = "batch_line",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order`` value.

    ``columns`` are the output columns besides the key (default: all but ``order``,
    which is kept as well)."""
    cols = [c for c in (columns or batch.columns) if c not in (key, order)]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols + [order]]), F.col(order))
    return batch.groupBy(key).agg(winner.alias("_w")).select(key, *[f"_w.{c}" for c in cols + [order]])


def upsert(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Merge ``incoming`` (one row per key) into ``target``: target rows of keys not
    incoming stay unchanged, every incoming key replaces all target rows of that key,
    and incoming nulls overwrite. Column sets must match by name."""
    cols = target.columns
    kept = target.join(incoming.select(key).distinct(), key, "left_anti")
    return kept.select(*cols).unionByName(incoming.select(*cols))


def sales_batch_latest(batch: DataFrame, valid_only: bool = False,
                       extra: Sequence[str] = ()) -> DataFrame:
    """Latest incoming row per sales key with an integer ``dateid`` and ``valid``.

    With ``valid_only``, rows whose date text is not a number are passed over: the
    latest valid row wins, and a key without one comes out not valid. Otherwise the
    latest row wins and may be invalid. Either way rows are not filtered before the
    aggregation, so the date text is parsed once per row. ``extra`` columns are
    carried from the winning row.
    """
    typed = with_dateid_as_long(batch)
    order = "batch_line"
    if valid_only:
        typed = typed.withColumn("_rank", F.struct(F.col("valid"), F.col("batch_line")))
        order = "_rank"
    cols = SALES_COLUMNS + ["valid", "batch_line", *extra]
    return latest_per_key(typed, "salesid", order=order, columns=cols).drop("_rank")


def sales_upsert(target: DataFrame, batch: DataFrame, dedupe: bool = True) -> DataFrame:
    """Merge a sales batch into the fact. Per key the latest batch row wins; keys whose
    winning row has a non-numeric date text are left out of the merge. An empty batch
    changes nothing."""
    winners = sales_batch_latest(batch).filter("valid").select(*SALES_COLUMNS)
    return upsert(distinct_if(target, dedupe).select(*SALES_COLUMNS), winners, "salesid")


def products_new_rows(products: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest incoming row of each product key not yet in the master; incoming rows
    for known keys are ignored even when they differ."""
    winners = latest_per_key(batch, "productid", columns=PRODUCT_COLUMNS)
    return drop_loaded_keys(winners, products, "productid").select(*PRODUCT_COLUMNS)


def products_upsert(products: DataFrame, batch: DataFrame, dedupe: bool = True) -> DataFrame:
    """Merge incoming product changes: latest incoming row per key inserted or
    replacing every existing row of that key."""
    winners = latest_per_key(batch, "productid", columns=PRODUCT_COLUMNS).select(*PRODUCT_COLUMNS)
    return upsert(distinct_if(products, dedupe).select(*PRODUCT_COLUMNS), winners, "productid")


def batch_change_audit(extract: DataFrame, batch: DataFrame) -> DataFrame:
    """Incoming lines that re-send a loaded key, whether they change it, and how many
    distinct loaded rows the key has. A line is unchanged when some loaded row equals
    it in every column (nulls equal); a date text that is not a number is a change."""
    hits = loaded_hits(batch, extract, "salesid")
    loaded = extract.join(hits, "salesid", "left_semi").distinct()
    per_key = loaded.groupBy("salesid").agg(F.count(F.lit(1)).alias("n_loaded_rows"))
    incoming = (with_dateid_as_long(batch.select("batch_line", *SALES_COLUMNS), valid="_valid")
                .join(per_key, "salesid"))
    same = loaded.select(*[F.col(c).alias(f"_l_{c}") for c in SALES_COLUMNS], F.lit(True).alias("_same"))
    cond = [incoming[c].eqNullSafe(same[f"_l_{c}"]) for c in SALES_COLUMNS] + [incoming["_valid"]]
    matched = incoming.join(same, cond, "left")
    return matched.select("batch_line", "salesid", F.col("_same").isNull().alias("changed"),
                          "n_loaded_rows")


def product_change_audit(products: DataFrame, batch: DataFrame) -> DataFrame:
    """Incoming product rows that re-send a known key, whether they change it (no
    master row equals them in every column, nulls equal), and how many distinct master
    rows the key has. Insert-only loading ignores these rows, so this is where price
    and name changes show up."""
    hits = loaded_hits(batch, products, "productid")
    loaded = products.select(*PRODUCT_COLUMNS).join(hits, "productid", "left_semi").distinct()
    per_key = loaded.groupBy("productid").agg(F.count(F.lit(1)).alias("n_loaded_rows"))
    incoming = batch.select("batch_line", *PRODUCT_COLUMNS).join(per_key, "productid")
    same = loaded.select(*[F.col(c).alias(f"_l_{c}") for c in PRODUCT_COLUMNS], F.lit(True).alias("_same"))
    cond = [incoming[c].eqNullSafe(same[f"_l_{c}"]) for c in PRODUCT_COLUMNS]
    return (incoming.join(same, cond, "left")
            .select("batch_line", "productid", F.col("_same").isNull().alias("changed"), "n_loaded_rows"))


def late_sales_report(batch: DataFrame, allowance_days: int = 30,
                      block_lines: int = 1_000_000) -> DataFrame:
    """Incoming lines whose sale day lags more than ``allowance_days`` behind the latest
    sale day received before them (by ``batch_line``); lines without a real day are
    ignored.

    The running maximum is computed without a global sort: lines are cut into blocks
    of ``block_lines`` consecutive positions, each block's maximum is taken by a
    grouped aggregation, the maxima of all earlier blocks are combined over the small
    per-block table, and the within-block running maximum is a window partitioned by
    block. No task ever holds more than one block.
    """
    # Lines without a real day keep a null day, which every max below ignores and the
    # final lag test rejects. Filtering them out here would make Spark push the filter
    # under the projection and parse each date key several times.
    typed = with_dateid_as_long(batch.select("batch_line", "salesid", "dateid"))
    days = (typed.select("batch_line", "salesid", dateid_to_day("dateid").alias("sale_day"))
            .withColumn("_block", F.floor(F.col("batch_line") / F.lit(block_lines)).cast("bigint")))
    block_max = days.groupBy("_block").agg(F.max("sale_day").alias("_bmax"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks = block_max.select("_block", F.max("_bmax").over(before).alias("_prior"))
    within = Window.partitionBy("_block").orderBy("batch_line").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("sale_day").over(within), F.col("_prior"))
    lagged = (days.join(prior_blocks, "_block", "left").withColumn("_latest", latest)
              .withColumn("lag_days", F.datediff("_latest", "sale_day")))
    return (lagged.filter(F.col("sale_day").isNotNull() & (F.col("lag_days") > allowance_days))
            .select("batch_line", "salesid", "sale_day", F.col("lag_days").cast("int")))


def delivery_summary(extract: DataFrame, batch: DataFrame) -> DataFrame:
    """Per delivery: lines, lines re-sending a loaded key, keys new to the fact and to
    every earlier delivery, and revenue."""
    keys = loaded_hits(batch, extract, "salesid")
    flagged = batch.join(keys.withColumn("_loaded", F.lit(True)), "salesid", "left")
    per_batch = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_loaded").isNotNull()).alias("n_resent"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    first_seen = (batch.join(keys, "salesid", "left_anti").groupBy("salesid")
                  .agg(F.min("batch_id").alias("batch_id"))
                  .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_new")))
    return (per_batch.join(first_seen, "batch_id", "left")
            .select("batch_id", "n_rows", "n_resent",
                    F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"), "revenue"))


# ---- jobs over a source folder -------------------------------------------------------

def existing_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales keys already loaded."""
    return existing_keys(read_table(spark, source_dir, "sales_extract"), "salesid")


def new_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incoming sales lines with unseen keys."""
    batch = read_table(spark, source_dir, "sales_batch").select(
        "batch_line", "salesid", "dateid", "productid", "storeid", "qtysold", "revenue")
    return new_rows(batch, read_table(spark, source_dir, "sales_extract"), "salesid").rows.select(
        "batch_line", "salesid", "dateid", "productid", "storeid", "qtysold", "revenue")


def upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after merging the incoming sales lines."""
    return sales_upsert(read_table(spark, source_dir, "sales_extract"),
                        read_table(spark, source_dir, "sales_batch"))


def products_new_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """New products from the incoming changes."""
    return products_new_rows(read_table(spark, source_dir, "products"),
                             read_table(spark, source_dir, "products_batch"))


def products_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product master after merging the incoming changes."""
    return products_upsert(read_table(spark, source_dir, "products"),
                           read_table(spark, source_dir, "products_batch"))


def batch_change_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-sent sales keys and whether they change."""
    return batch_change_audit(read_table(spark, source_dir, "sales_extract"),
                              read_table(spark, source_dir, "sales_batch"))


def product_change_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-sent product keys and whether they change."""
    return product_change_audit(read_table(spark, source_dir, "products"),
                                read_table(spark, source_dir, "products_batch"))


def late_sales_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incoming lines far older than the feed's latest day."""
    return late_sales_report(read_table(spark, source_dir, "sales_batch"))


def delivery_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-delivery counts and revenue."""
    return delivery_summary(read_table(spark, source_dir, "sales_extract"),
                            read_table(spark, source_dir, "sales_batch"))

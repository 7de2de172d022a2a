"""Sales deliveries as a stream: append new keys, merge into the fact, and keep
region totals current.

Deliveries arrive as Parquet files read by a file stream source. Each micro-batch
goes through ``foreachBatch``, which writes its rows to a new folder
``deltas/epoch=<id>/run=<id>``; nothing is overwritten or deleted. The stream's
checkpoint records which files were consumed, so a restart resumes where it stopped;
if a micro-batch is retried, its rows are written again and collapse on read, where
each key's row with the largest ``batch_line`` wins. Reading the fact therefore
merges the existing fact, which is never copied, with the deltas (merge on read).

Rows whose date text is not a number are dropped before anything else and never
replace a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.incremental import (
    drop_loaded_keys, latest_per_key, sales_batch_latest,
)
from tillroll.schemas import MONEY, SALES_COLUMNS
from tillroll.session import run_dir, shared_dir
from tillroll.sources.storage import committed_children, path_exists
from tillroll.sources.tables import read_table, table_pattern

SALES_BATCH_SCHEMA = T.StructType([
    T.StructField("salesid", T.LongType()), T.StructField("dateid", T.StringType()),
    T.StructField("productid", T.LongType()), T.StructField("storeid", T.LongType()),
    T.StructField("qtysold", T.IntegerType()), T.StructField("revenue", MONEY),
    T.StructField("batch_id", T.IntegerType()), T.StructField("batch_line", T.LongType()),
])


def read_deliveries(spark: SparkSession, path: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of incoming sales lines from the Parquet files under ``path``
    (optionally only files matching ``file_glob``), oldest file first."""
    reader = spark.readStream.schema(SALES_BATCH_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _latest_valid(batch: DataFrame) -> DataFrame:
    """Per key, the latest line whose date text is a number; keys without one drop."""
    latest = sales_batch_latest(batch, valid_only=True)
    return latest.filter("valid").select(*SALES_COLUMNS, "batch_line")


class StreamedFact:
    """The fact as its starting rows (``base``, the existing fact, never copied; its
    exact repeats count once when ``dedupe``) plus delta folders that a stream writes
    under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None,
                 dedupe: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self._source = None if base is None else base.select(*SALES_COLUMNS)
        self._dedupe = dedupe

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def base(self) -> DataFrame:
        if self._source is None:
            raise ValueError("this view of the fact was opened without its starting rows")
        return self._source.distinct() if self._dedupe else self._source

    def base_keys(self) -> DataFrame:
        """The starting rows' keys, read straight from the source (no de-duplication)."""
        return self._source.select("salesid")

    def write_delta(self, rows: DataFrame, epoch_id: int, name: str = "deltas") -> None:
        rows.write.parquet(self.path(name, f"epoch={epoch_id}", f"run={uuid.uuid4().hex}"))

    def deltas(self, name: str = "deltas") -> DataFrame | None:
        path = self.path(name)
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.option("basePath", path).parquet(path)

    def latest_appended(self, before_epoch: int | None = None,
                        keys: DataFrame | None = None) -> DataFrame | None:
        """Per appended key, its latest row; only from epochs before ``before_epoch``
        and only for ``keys`` when given (the deltas are cut down before grouping)."""
        d = self.deltas()
        if d is None:
            return None
        if before_epoch is not None:
            d = d.filter(F.col("epoch") < before_epoch)
        if keys is not None:
            d = d.join(keys.select("salesid").distinct(), "salesid", "left_semi")
        return latest_per_key(d, "salesid", columns=SALES_COLUMNS)

    def read(self, mode: str = "append_new") -> DataFrame:
        """The fact. ``append_new``: the starting rows plus the latest appended row of
        each key absent from them. ``upsert``: appended keys replace every starting row
        of that key."""
        base = self.base()
        latest = self.latest_appended()
        if latest is None:
            return base
        latest = latest.select(*SALES_COLUMNS)
        if mode == "append_new":
            return base.unionByName(drop_loaded_keys(latest, self.base_keys()))
        kept = base.join(latest.select("salesid"), "salesid", "left_anti")
        return kept.unionByName(latest)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         name: str | None = None) -> StreamingQuery:
    """Start the stream. With ``available_now`` it processes what is there and stops;
    otherwise it keeps running under ``name`` (see ``spark.streams.active``)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_sales_load(spark: SparkSession, deliveries: DataFrame, extract: DataFrame, root: str,
                      checkpoint: str, mode: str = "append_new",
                      available_now: bool = True) -> StreamedFact:
    """Run the delivery stream into a :class:`StreamedFact` at ``root``.

    The fact starts as the distinct extract rows. Each micro-batch keeps its valid
    lines (and, for ``append_new``, drops keys of the extract), reduces them to the
    latest line per key and appends them as a delta. With ``available_now`` the
    stream processes what is there and stops; otherwise it keeps running.
    """
    fact = StreamedFact(spark, root, extract)
    base_keys = fact.base_keys()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        winners = _latest_valid(batch)
        if mode == "append_new":
            winners = drop_loaded_keys(winners, base_keys)
        fact.write_delta(winners, epoch_id)

    _run(deliveries, handle, checkpoint, available_now, name=f"sales_stream_{mode}")
    return fact


def _region_sums(rows: DataFrame, stores: DataFrame, sign: int) -> DataFrame:
    """Signed revenue and quantity sums per region, with counts of non-null values
    (a total is null when it has no non-null value)."""
    return (rows.join(stores, "storeid").groupBy("region")
            .agg((F.count(F.lit(1)) * sign).alias("n"),
                 (F.sum("revenue") * sign).cast("decimal(20,2)").alias("revenue"),
                 (F.sum("qtysold") * sign).cast("bigint").alias("qty"),
                 (F.count("revenue") * sign).alias("n_rev"),
                 (F.count("qtysold") * sign).alias("n_qty")))


def stream_region_totals(spark: SparkSession, deliveries: DataFrame, extract: DataFrame,
                         stores: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True) -> str:
    """Keep revenue and quantity totals per store region current as new sales keys
    arrive. Returns ``root``; read the totals with :func:`read_region_totals`.

    Starting totals come from the distinct extract rows joined to the distinct store
    rows. Each micro-batch computes, for its new keys, the change to the totals: the
    new latest line is added and, when the key had an earlier appended line, that
    line is subtracted. Changes are stored per epoch; a retried epoch recomputes the
    same change from deltas of earlier epochs only, and reads take one run per epoch,
    so nothing is counted twice.
    """
    fact = StreamedFact(spark, root, extract)
    st = stores.distinct().select("storeid", "region")
    if not committed_children(spark, fact.path("base_totals")):
        _region_sums(fact.base(), st, 1).write.parquet(
            fact.path("base_totals", f"run={uuid.uuid4().hex}"))
    base_keys = fact.base_keys()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        winners = drop_loaded_keys(_latest_valid(batch), base_keys).checkpoint(eager=True)
        prior = fact.latest_appended(before_epoch=epoch_id, keys=winners)
        if prior is None:
            added, removed = winners, None
        else:
            both = prior.unionByName(winners)
            current = latest_per_key(both, "salesid", columns=SALES_COLUMNS)
            moved = current.join(prior.select("salesid", F.col("batch_line").alias("_old")), "salesid", "left")
            changed = moved.filter(F.col("_old").isNull() | (F.col("batch_line") != F.col("_old")))
            added = changed.drop("_old")
            removed = prior.join(changed.filter(F.col("_old").isNotNull()).select("salesid"), "salesid", "left_semi")
        change = _region_sums(added, st, 1)
        if removed is not None:
            change = change.unionByName(_region_sums(removed, st, -1))
        fact.write_delta(winners, epoch_id)
        fact.write_delta(change, epoch_id, name="totals_delta")

    _run(deliveries, handle, checkpoint, available_now, name="region_totals")
    return root


def read_region_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current totals per region: starting totals plus one stored change per epoch."""
    fact = StreamedFact(spark, root)
    cols = ["region", "n", "revenue", "qty", "n_rev", "n_qty"]
    parts = spark.read.parquet(fact.path("base_totals")).select(*cols)
    changes = fact.deltas("totals_delta")
    if changes is not None:
        first_run = changes.groupBy("epoch").agg(F.min("run").alias("run"))
        changes = changes.join(first_run, ["epoch", "run"], "left_semi")
        parts = parts.unionByName(changes.select(*cols))
    totals = parts.groupBy("region").agg(F.sum("n").alias("n"), F.sum("revenue").alias("r"),
                                         F.sum("qty").alias("q"), F.sum("n_rev").alias("nr"),
                                         F.sum("n_qty").alias("nq"))
    return totals.filter(F.col("n") > 0).select(
        "region",
        F.when(F.col("nr") > 0, F.col("r")).cast("decimal(20,2)").alias("total_revenue"),
        F.when(F.col("nq") > 0, F.col("q")).cast("bigint").alias("total_quantity"))


# ---- jobs over a source folder -------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_dir(spark, name)
    return root, root + "/_checkpoint"


def _deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_deliveries(spark, table_pattern(source_dir, "sales_batch"), max_files_per_trigger=None)


def sales_batch_stream_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the incoming sales lines and append new keys to the fact; return the
    appended rows (the latest line of each new key)."""
    shared_dir(spark)
    root, cp = _stream_paths(spark, "stream-load")
    fact = stream_sales_load(spark, _deliveries(spark, source_dir),
                             read_table(spark, source_dir, "sales_extract"), root, cp)
    appended = fact.latest_appended().select(*SALES_COLUMNS)
    return drop_loaded_keys(appended, fact.base_keys())


def sales_batch_stream_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the incoming sales lines and merge them into the fact; return the fact."""
    shared_dir(spark)
    root, cp = _stream_paths(spark, "stream-upsert")
    fact = stream_sales_load(spark, _deliveries(spark, source_dir),
                             read_table(spark, source_dir, "sales_extract"), root, cp, mode="upsert")
    return fact.read("upsert")


def region_totals_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the incoming sales lines and keep region totals current; return them."""
    shared_dir(spark)
    root, cp = _stream_paths(spark, "stream-region-totals")
    stream_region_totals(spark, _deliveries(spark, source_dir),
                         read_table(spark, source_dir, "sales_extract"),
                         read_table(spark, source_dir, "stores"), root, cp)
    return read_region_totals(spark, root)

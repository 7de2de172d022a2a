"""Mixing sources to target weights, with a splitting tree of exact block quotas.

Each source's documents form a stream in random order, counted in words and cut into
blocks. The mix takes blocks from the start of the stream until the source's target is
reached, and starts the stream anew if the target is larger than the source. A binary
tree deals these blocks to the output shards: each node divides its quota of every
source between its halves by a multivariate hypergeometric draw, so a shard gets what a
perfect shuffle of all blocks would give it, while every source's total stays exact. A
shard reads the next free run of each source's stream and shuffles it by ``order_key``.

Everything is a DataFrame expression. Word positions come from running sums inside
4096 random buckets per source, so that a source with a third of all documents is
spread out; only rows per source, bucket and shard are ever gathered.

Edge cases: a null text has no words and is never taken; a null source is a source of
its own and the last one; repeated rows are documents of their own; an empty table
gives an empty mix; the order of the input rows does not matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.flat_text import WORD
from tillroll.session import shared_dir
from tillroll.sources.tables import read_table

BUCKET_BITS = 12
"""A source's stream is put together from 2 to the power of this many random buckets."""


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total_share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2),
                   most: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``total_share`` of all words. No target is above ``most`` times its source's size;
    what is cut off goes to the other sources by weight. One row per source is sorted in
    a single task."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(ordered) - 1) % len(weights)]
    # Sources reach their cap in the order of cap per weight. The water level is the
    # remaining words per remaining weight at the first source that stays below its cap.
    full_at = F.col("cap") / F.col("weight")
    filling = Window.orderBy(full_at, F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    left = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sources.select("*", turn.alias("weight"), (F.col("source_size") * most).alias("cap"))
            .select("*", (left / weight).alias("level"), full_at.alias("full_at"))
            .select("*", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                    .over(everything)["level"].alias("water"))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("water") * F.col("weight"), F.col("cap"))).alias("target")))


def _log_factorial(n: Column) -> Column:
    """Logarithm of n!, by Stirling's series above 8 and a table below."""
    x = n + F.lit(1.0)
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
    small = F.array(*[F.log(F.lit(float(f))) for f in (1, 1, 2, 6, 24, 120, 720, 5040, 40320)])
    return F.when(n <= 8, F.get(small, n.cast("int"))).otherwise(series)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), lambda held: use(held))[0]


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` out of ``total`` are among the ``marked``: the quantile of the
    hypergeometric distribution at ``uniform``, within ten deviations of the mean."""
    mean = drawn * marked / F.greatest(total, F.lit(1))
    spread = 10 * F.sqrt(F.greatest(mean * (1 - marked / F.greatest(total, F.lit(1))), F.lit(0.0))) + 10
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - spread)).cast("long")
    high = F.least(drawn, marked, F.ceil(mean + spread)).cast("long")
    weight = lambda k: -(_log_factorial(k) + _log_factorial(marked - k) + _log_factorial(drawn - k)
                         + _log_factorial(total - marked - drawn + k))
    relative = lambda logs: _once(F.array_max(logs), lambda top: F.transform(logs, lambda x: F.exp(x - top)))
    state = lambda over, k: F.struct(over.alias("over"), k.alias("k"))

    def quantile(chances: Column) -> Column:
        # Subtract chances from the uniform share until it is used up.
        whole = F.aggregate(chances, F.lit(0.0), lambda a, x: a + x)
        return F.aggregate(chances, state(uniform * whole, low), lambda s, x: F.when(
            s["over"] > x, state(s["over"] - x, s["k"] + 1)).otherwise(state(F.lit(-1.0), s["k"])))["k"]

    return F.least(_once(_once(F.transform(F.sequence(low, high), weight), relative), quantile), high)


def shard_quotas(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal each source's ``blocks`` to 2 to the power of ``levels`` shards of equal size.

    Takes one row per source (``source``, ``blocks``) and returns ``source`` and
    ``shard_ends``: after which of its blocks the part of each shard ends."""
    quota = F.struct("source", F.col("blocks").alias("n"))
    nodes = blocks.agg(F.sort_array(F.collect_list(quota)).alias("quotas")).select("quotas", F.lit(0).alias("shard"))
    count = lambda quotas: F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q["n"])

    def draws(level: int):
        def divide(state: Column, q: Column) -> Column:
            uniform = F.pmod(F.xxhash64(q["source"], F.col("shard"), F.lit(level), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
            return _once(hypergeometric(state["total"], q["n"], state["slots"], uniform), lambda mine: F.struct(
                (state["total"] - q["n"]).alias("total"), (state["slots"] - mine).alias("slots"),
                F.concat(state["left"], F.array(mine)).alias("left")))
        return divide

    for level in range(levels):
        start = F.struct(F.col("total"), F.floor(F.col("total") / 2).alias("slots"), F.array().cast("array<bigint>").alias("left"))
        halves = (nodes.withColumn("total", count(F.col("quotas")))
                  .withColumn("left", F.aggregate("quotas", start, draws(level))["left"]))
        part = lambda right: F.zip_with("quotas", "left", lambda q, n: F.struct(
            q["source"].alias("source"), (q["n"] - n if right else n).alias("n")))
        # explode() keeps the optimizer from writing each level's draw into the next one's.
        nodes = halves.select("shard", F.explode(F.array(
            F.struct(F.lit(0).alias("side"), part(False).alias("quotas")),
            F.struct(F.lit(1).alias("side"), part(True).alias("quotas")))).alias("half")).select(
                (F.col("shard") * 2 + F.col("half.side")).alias("shard"), "half.quotas")
    dealt = nodes.select("shard", F.explode("quotas").alias("q")).groupBy("q.source").agg(
        F.sort_array(F.collect_list(F.struct("shard", "q.n"))).alias("parts"))
    ends = F.transform(F.sequence(F.lit(1), F.size("parts")), lambda i: F.aggregate(
        F.slice("parts", 1, i), F.lit(0).cast("long"), lambda a, p: a + p["n"]))
    return dealt.select("source", ends.alias("shard_ends"))


def mix(documents: DataFrame, block_words: int = 1024, levels: int = 4, seed: int = 11,
        total_share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), most: float = 2.0) -> DataFrame:
    """Add to rows of ``doc_id``, ``source`` and ``size`` (and any others) the columns
    ``source_size``, ``target`` and ``pieces``.

    A piece is a run of words of the document within one block: ``pass`` (0 for the first
    time the stream is read), ``first_word``, ``words``, ``shard``, and ``order_key``, by
    which the shard is to be sorted."""
    key = F.xxhash64("doc_id", "size", F.lit(seed))
    # One column for source and bucket, never null: the running sums and the join then share a
    # shuffle of the documents.
    documents = documents.withColumn("_key", key).withColumn(
        "_place", F.struct("source", F.shiftrightunsigned("_key", 64 - BUCKET_BITS).alias("bucket")))
    buckets = documents.groupBy("_place").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("_place.source").orderBy("_place.bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_place", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_before"))
    targets = source_targets(documents.select("source", "size"), total_share, weights, most).withColumn(
        "_take", F.round("target").cast("long"))
    quotas = shard_quotas(targets.select("source", F.ceil(F.col("_take") / block_words).alias("blocks")), levels, seed)
    targets = targets.join(quotas, targets["source"].eqNullSafe(quotas["source"])).drop(quotas["source"])
    starts = buckets.join(targets, F.col("_place.source").eqNullSafe(targets["source"])).drop("source")
    within = Window.partitionBy("_place").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = documents.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(starts, "_place")

    def pieces(number: int) -> Column:
        start = F.col("_before") + F.col("_within") + number * F.col("source_size")
        taken = F.least(F.col("size"), F.col("_take") - start)

        def piece(block: Column) -> Column:
            first = F.greatest(block * block_words, start)
            words = F.least((block + 1) * block_words, start + taken) - first
            shard = F.size(F.filter("shard_ends", lambda end: end <= block))
            return F.struct(F.lit(number).alias("pass"), (first - start).alias("first_word"), words.alias("words"),
                            shard.alias("shard"), F.xxhash64("source", block, F.lit(seed)).alias("order_key"))

        blocks = F.sequence(F.floor(start / block_words), F.floor((start + taken - 1) / block_words))
        return F.when(taken > 0, F.transform(blocks, piece)).otherwise(F.array())

    every = F.concat(*[pieces(n) for n in range(int(-(-most // 1)))])
    return placed.withColumn("pieces", every).drop("_key", "_place", "_before", "_within", "_take", "shard_ends")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The texts that the mix takes, with the columns of ``documents``: one row for each
    time a document is taken. Only a source's last document can be cut short; its words
    are then joined by single spaces.

    A document goes to the shard that its first word is dealt to. The rows come shard after
    shard, each in random order; a large shard takes several partitions. Columns may have any
    names, also those that ``mix`` adds."""
    mixed = mix(documents.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("row")), **options)
    passes = F.array_distinct(F.transform("pieces", lambda p: p["pass"]))
    rows = mixed.withColumn("pass", F.explode(passes)).withColumn(
        "parts", F.filter("pieces", lambda p: p["pass"] == F.col("pass")))
    words = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["words"])
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0)), F.lit(1), words.cast("int")), " ")
    text = F.when(words == F.col("size"), F.col("row.text")).otherwise(cut)
    order = ["shard", "order_key", "shuffled"]
    dealt = rows.select(F.col("parts")[0]["shard"].alias("shard"), F.col("parts")[0]["order_key"].alias("order_key"),
                        F.xxhash64("doc_id", "pass").alias("shuffled"), F.col("row").withField("text", text).alias("row"))
    return dealt.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")


def source_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, next to its size and
    its source's size and target, and the shards that its words go to."""
    shared_dir(spark)
    sized = read_table(spark, source_dir, "documents").select("doc_id", "source", word_count().alias("size")).checkpoint()
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda a, p: a + p["words"])
    return mix(sized).select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                             F.array_distinct(F.transform("pieces", lambda p: p["shard"])).alias("shards"))

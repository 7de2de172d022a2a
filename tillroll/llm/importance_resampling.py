"""Draw the documents that look most like a target, by hashed n-gram importance weights.

Each text is reduced to its words with single spaces between them. An overlapped regular
expression with boundaries on both sides then gives every run of one word, of two words and so on
as a span, and the CRC of a span names its bucket. A bucket's gain is the logarithm of how much
more often the target falls into it than the corpus does. A document's weight is its mean gain.
Adding Gumbel noise to the weights and taking the highest is drawing without replacement in
proportion to the exponentials of the weights.

The corpus is scanned once: the buckets of every document are written to the shared folder, and
counts and weights come from there. Only one count and one gain per bucket leave the tasks.

Edge cases: null and empty texts, and texts without a word, have no features and weight 0. Texts of
any length are taken whole, as one stream of spans. Repeated rows each have their own rank, though
the same noise. A null id counts as an empty one. An empty target gives weights that only tell common buckets
from rare ones; an empty table gives no rows. Other columns of the tables play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.plain_words import words_of
from tillroll.session import run_dir
from tillroll.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 2
"""Words in the longest run that counts as a feature."""
SCALE = 1000
"""Gains, weights and noise are whole thousandths."""


def span_pattern(n: int) -> regex.Pattern:
    """Every run of ``n`` words in a text with one space before, between and after its words. The
    leading space lets the search jump from word to word."""
    return regex.compile(rb" ([^ ]++" + rb" [^ ]++" * (n - 1) + rb")(?= )")


def with_buckets(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and the bucket of every feature, as packed integers."""
    patterns, kind = [span_pattern(n) for n in range(1, longest + 1)], np.uint16 if buckets <= 1 << 16 else np.uint32

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, packed = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                line = b" " + b" ".join(words) + b" "
                found = np.concatenate([
                    (np.fromiter(map(crc32, map(itemgetter(1), p.finditer(line, overlapped=True))), np.uint32) % buckets).astype(kind)
                    for p in patterns])
                n_words.append(len(words))
                n_features.append(len(found))
                packed.append(found.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(packed, pa.binary())],
                ["doc_id", "n_words", "n_features", "buckets"])

    return texts.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, "doc_id long, n_words long, n_features long, buckets binary")


def unpack(column: pa.Array, buckets: int) -> np.ndarray:
    """The buckets of all rows, one row after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16 if buckets <= 1 << 16 else np.uint32)


def bucket_counts(scanned: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket. Every task sends one count per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(unpack(batch.column(0), buckets), minlength=buckets)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in scanned.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of target share over corpus share, one added to each count."""
    s_all, t_all, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(SCALE * math.log(float((t + 1) * (s_all + buckets)) / float((s + 1) * (t_all + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of each document: how much more its
    features belong to ``target`` (a column ``text``) than to the corpus, in thousandths."""
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "ngram-buckets")
    with_buckets(documents, buckets, longest).write.parquet(folder)
    scanned = spark.read.parquet(folder)
    goal = with_buckets(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), buckets, longest)
    gain = gains(bucket_counts(scanned, buckets), bucket_counts(goal, buckets))

    def weight(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n_features").to_numpy()
            sums = np.concatenate([[0], np.cumsum(gain[unpack(batch.column("buckets"), buckets)])])
            ends = np.cumsum(n)
            mean = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(mean)], ["doc_id", "n_words", "n_features", "weight"])

    return scanned.mapInArrow(weight, "doc_id long, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Add ``score``, the weight with Gumbel noise from a hash of seed and id, and ``rank``: the
    place of a drawn document, null for the others. Of the documents with ``least_words`` words,
    ``percent`` in a hundred are drawn.

    Scores are sorted in ranges, so a place is the rows of earlier ranges plus the row's own
    place in its range; only one count per range reaches the driver."""
    spark = weighed.sparkSession
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = -SCALE * F.log(-F.log((number.cast("double") + 0.5) / float(1 << 32)))
    scored = (weighed.withColumn("score", (F.col("weight") + F.floor(noise)).cast("long"))
              .withColumn("able", F.col("n_words") >= least_words).withColumn("row", F.monotonically_increasing_id()))
    parts = [run_dir(spark, f"resampling-{name}") for name in ("scores", "order")]
    scored.write.parquet(parts[0])
    order = [F.desc("able"), F.desc("score"), F.asc("doc_id"), F.asc("row")]
    (spark.read.parquet(parts[0]).repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(parts[1]))
    placed = spark.read.parquet(parts[1]).withColumn("range", F.shiftright("at", 33))
    before, able, starts = 0, 0, []
    for row in placed.groupBy("range").agg(F.count("*").alias("n"), F.count_if("able").alias("able")).orderBy("range").collect():
        starts.append((row.range, before))
        before, able = before + row.n, able + row.able
    starts = spark.createDataFrame(starts, "range long, before long")
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return (placed.join(F.broadcast(starts), "range")
            .withColumn("rank", F.when(place <= percent * able // 100, place))
            .select(*weighed.columns, "score", "rank"))


def resampled_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the quarter drawn."""
    weighed = weigh(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return draw(weighed).select("doc_id", "n_features", "weight", "score", "rank", "n_words")

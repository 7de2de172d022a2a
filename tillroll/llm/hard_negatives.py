"""Mine hard negatives: rows of another label that are almost as near to an anchor as its positives.

Components are whole numbers, and scores are exact inner products. Rows are packed: after a bias
makes all components non-negative, the same component of several rows goes into separate fields of
one wide integer, wide enough that no sum can run over. One multiplication per component of an anchor then
serves all rows of the integer, and shifts and masks give back each row's score. Integers under 2^53
are exact in double precision, where matrix products are fastest; larger components use Python's
integers, which have no limit.

Anchors and rows are cut into blocks by hash. Every block of anchors meets every block of rows in a
task of its own, and only the best few rows per anchor leave it. A first round finds the
positives, a second one the negatives within the margins that the positives set.

Edge cases: rows with a null label, a null vector or a null or non-finite component take no part.
Missing components of a shorter vector count as zero. Equal rows count once; different rows with one
id are separate anchors, and never each other's partners. An anchor without positives or
negatives gives no rows. Scores outside 64 bits are returned as the nearest 64-bit number. An empty table
gives no rows. Other columns of the table play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.common import top_k_per_group
from tillroll.session import run_dir

UNIT = 256
"""A component of 1.0 as a whole number."""
EXACT_BITS = 53
"""Whole numbers under two to this power are exact in double precision."""
ANCHORS, ROWS, SLICE = 8192, 4096, 256
"""Anchors and rows in a block, and anchors scored at a time."""
LONG = np.iinfo(np.int64)


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with every row, both whole numbers."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low = int(anchors.min()), int(rows.min())
    high = int(anchors.max()) - low[0], int(rows.max()) - low[1]
    bits = max(1, (anchors.shape[1] * high[0] * high[1]).bit_length())
    exact = bits <= EXACT_BITS
    fields, kind = (EXACT_BITS // bits, np.int64) if exact else (4, object)
    left, right = anchors.astype(kind) - low[0], rows.astype(kind) - low[1]
    short = -len(rows) % fields
    padded = np.concatenate([right, np.zeros((short, rows.shape[1]), kind)]).reshape(-1, fields, rows.shape[1])
    wide = sum(padded[:, k] << bits * k for k in range(fields))
    sums = (left.astype(float) @ wide.astype(float).T).astype(np.int64) if exact else left @ wide.T
    scores = np.stack([sums >> bits * k & (1 << bits) - 1 for k in range(fields)], axis=2).reshape(len(anchors), -1)[:, :len(rows)]
    # Undo the bias: (a - p)(r - q) summed is ar - q a - p r + pq summed.
    return scores + low[1] * left.sum(1)[:, None] + low[0] * right.sum(1)[None] + anchors.shape[1] * low[0] * low[1]


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores are, highest first and ties in order."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of equal length, shorter ones filled up with zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy()
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.combine_chunks().flatten().to_numpy()
    return out


def meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int],
         pick: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]], columns: str) -> DataFrame:
    """Score every anchor with every row, a block of each at a time. ``pick`` gets an anchor, its
    scores and the ids and labels of the rows in order of their ids, and gives the results to keep."""
    names = [c.split()[0] for c in columns.split(", ")]

    def score(group: pa.Table) -> pa.Table:
        is_anchor = group["asks"]
        left, right = group.filter(is_anchor), group.filter(pc.invert(is_anchor)).sort_by([("vec_id", "ascending"), ("row", "ascending")])
        ids, labels = right["vec_id"].to_numpy(), right["label"].to_numpy()
        both = matrix(group.select(["vector"])["vector"]).shape[1]
        fit = lambda m: np.pad(m, ((0, 0), (0, both - m.shape[1])))
        a, r, out = fit(matrix(left["vector"])), fit(matrix(right["vector"])), []
        asked = left.drop_columns(["vector"]).to_pylist()
        for first in range(0, len(a), SLICE):
            for anchor, scores in zip(asked[first:first + SLICE], packed_scores(a[first:first + SLICE], r), strict=True):
                out += pick(anchor, scores, ids, labels)
        return pa.table([pa.array(c) for c in zip(*out, strict=True)], names).cast(schema) if out else schema.empty_table()

    schema = pa.schema([(n, pa.int64()) for n in names])
    n_anchors, n_rows = blocks
    part = lambda n, salt: F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = anchors.withColumns({"asks": F.lit(True), "a": part(n_anchors, 1)}).withColumn("r", every(n_rows))
    asked = rows.withColumns({"asks": F.lit(False), "r": part(n_rows, 2)}).withColumn("a", every(n_anchors))
    return asking.unionByName(asked, allowMissingColumns=True).groupBy("a", "r").applyInArrow(score, columns)


def whole_components(embeddings: DataFrame) -> DataFrame:
    """The different rows that take part, with whole components and ``row``, a hash of the row."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * UNIT)).alias("vector"))
            .withColumn("row", F.xxhash64("vec_id", "label", "vector")).distinct())


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same label, the ``negatives``
    nearest rows of other labels whose score lies between the two ``percent`` of the positive's.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on the
    first two."""
    spark, folder = embeddings.sparkSession, run_dir(embeddings.sparkSession, "whole-vectors")
    whole_components(embeddings).write.parquet(folder)
    rows = spark.read.parquet(folder)
    anchors = rows.where(is_anchor)
    blocks = max(1, -(-anchors.count() // ANCHORS)), max(1, -(-rows.count() // ROWS))
    bound = lambda score: max(LONG.min, min(LONG.max, int(score)))

    def nearest_of_label(anchor, scores, ids, labels):
        of_label = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        for at in of_label[highest(scores[of_label], positives)]:
            yield anchor["row"], anchor["vec_id"], int(ids[at]), bound(scores[at])

    near = meet(anchors, rows, blocks, nearest_of_label, "row long, anchor_id long, positive_id long, positive_score long")
    near = top_k_per_group(near, ["row"], [F.desc("positive_score"), F.asc("positive_id")], positives)
    wanted = near.groupBy("row").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near"))

    def within_margins(anchor, scores, ids, labels):
        other = np.flatnonzero(labels != anchor["label"])
        of_other = scores[other]
        for positive in anchor["near"]:
            score = positive["positive_score"]
            lowest, most = -(-percent[0] * score // 100), percent[1] * score // 100
            inside = np.flatnonzero((of_other >= lowest) & (of_other <= most))
            for at in other[inside[highest(of_other[inside], negatives)]]:
                yield anchor["row"], anchor["vec_id"], positive["positive_id"], score, int(ids[at]), bound(scores[at])

    found = meet(anchors.join(wanted, "row"), rows, blocks, within_margins,
                 "row long, anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return top_k_per_group(found, ["row", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")

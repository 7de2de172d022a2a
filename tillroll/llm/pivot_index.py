"""Near duplicates among embeddings, with an index of pivot permutations.

A bounded sample of the vectors, without those that are close to another one, serves as
pivots. Every vector is described by its nearest pivots, and each pivot's inverted list holds the vectors that have it among them.
Two vectors of a list that share enough pivots are candidates, and their cosine is then
computed in double precision. A pair is judged only in the list of the first pivot that
it shares.

Equal vectors are one entry of the index. Long lists are cut into blocks that meet in
pairs. A block reports how many links each entry has and to which entry it leads, not
the pairs themselves, so the output stays as small as the table.

Edge cases: null vectors, zero vectors and those with null or non-finite components link
with nothing; vectors of another length than the pivots' link only with equal ones;
repeated rows of one id count as one vector; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.components import connected_components, local_components
from tillroll.session import shared_dir
from tillroll.sources.tables import read_table

MOST_PIVOTS = 4096
ROWS_PER_PIVOT = 50
NEAREST = 12
"""How many of its nearest pivots describe a vector."""
LEAST_SHARED = 2
APART = 0.1
"""How far below the cosine of a link that of two pivots must be."""
BLOCK_ROWS = 1500


def matrix(lists: pa.Array) -> np.ndarray:
    """An array of equally long lists as rows of a matrix of doubles."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: str = "embedding"):
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def spread_out(pivots: np.ndarray, cosine: float) -> np.ndarray:
    """The pivots without those whose cosine with an earlier one is at least ``cosine``. Among
    many pivots within one group of near copies, its members would each choose others."""
    close, kept = pivots @ pivots.T >= cosine, np.ones(len(pivots), bool)
    for i in range(len(pivots)):
        if kept[i]:
            kept[i + 1:] &= ~close[i, i + 1:]
    return pivots[kept]


def nearest_pivots(pivots: np.ndarray):
    """A column function from vectors to the numbers of their nearest pivots."""
    count = min(NEAREST, len(pivots))

    @arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        out = [np.zeros((0, count), int)]
        for first in range(0, len(vectors), 2000):
            likeness = unit(matrix(vectors.slice(first, 2000))) @ pivots.T
            out.append(np.argpartition(-likeness, count - 1, axis=1)[:, :count])
        numbers = np.concatenate(out).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(numbers) + 1, dtype=np.int32) * count), pa.array(numbers.ravel()))

    return nearest


def links_in_list(cosine: float):
    """Finds the links between two blocks of a pivot's list, or within one."""
    def find(key: tuple, rows: pa.Table) -> pa.Table:
        pivot, one, other = (k.as_py() for k in key)
        rows = rows.combine_chunks()
        ids, weight, block = (rows[c].to_numpy() for c in ("entry", "weight", "block"))
        vectors, near = (unit(matrix(rows["embedding"].combine_chunks())), matrix(rows["near"].combine_chunks()).astype(int))
        pivots, at = np.unique(near, return_inverse=True)
        has = np.zeros((len(ids), len(pivots)), np.float32)
        np.put_along_axis(has, at.reshape(near.shape), 1, axis=1)
        earlier = has[:, pivots < pivot]
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
        a, b = [], []
        for start in range(0, len(left), 500):
            part = left[start:start + 500]
            candidate = has[part] @ has[right].T >= min(LEAST_SHARED, near.shape[1])
            candidate &= earlier[part] @ earlier[right].T == 0
            if one == other:
                candidate &= part[:, None] < right[None, :]
            i, j = np.nonzero(candidate & (vectors[part] @ vectors[right].T >= cosine))
            a.append(part[i])
            b.append(right[j])
        a, b = (np.concatenate([np.zeros(0, int), *x]) for x in (a, b))
        links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
        linked = np.flatnonzero(links)
        root = local_components(len(ids), a, b)
        return pa.table({"entry": ids[linked], "links": links[linked].astype(np.int64), "leads_to": ids[root[linked]]})

    return find


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and
    ``embedding``: the number of other vectors whose cosine with it is at least ``cosine``, the
    smallest id that it reaches over such links, and whether that is its own."""
    vectors = vectors.select("vec_id", "embedding")
    good = vectors.where(usable()).distinct()
    entries = good.groupBy("embedding").agg(F.min("vec_id").alias("entry"), F.count("*").alias("weight")).checkpoint()
    total = entries.count()
    wanted = min(MOST_PIVOTS, max(16, total // ROWS_PER_PIVOT))
    drawn = entries.orderBy(F.xxhash64("embedding"), "entry").select("embedding").limit(wanted).toArrow()["embedding"].to_pylist()
    length = max(map(len, drawn), key=[*map(len, drawn)].count, default=0)
    pivots = unit(np.array([v for v in drawn if len(v) == length], float).reshape(-1, length)) if drawn else np.zeros((0, 1))
    if drawn:
        pivots = spread_out(pivots, cosine - APART)
        indexed = (entries.where(F.size("embedding") == length)
                   .withColumn("near", nearest_pivots(pivots)("embedding"))
                   .withColumn("pivot", F.explode("near")).checkpoint())
        # Lists of more than BLOCK_ROWS entries are cut; an entry goes to all pairs of its block.
        blocks = indexed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
        block = F.pmod(F.xxhash64("entry", F.lit(1)), F.col("blocks")).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least("block", other).alias("one"), F.greatest("block", other).alias("other")))
        meeting = (indexed.join(blocks, "pivot").withColumn("block", block).withColumn("pair", F.explode(pairs))
                   .select("pivot", "pair.one", "pair.other", "entry", "weight", "block", "embedding", "near"))
        found = (meeting.groupBy("pivot", "one", "other")
                 .applyInArrow(links_in_list(cosine), "entry long, links long, leads_to long").checkpoint())
    else:
        found = entries.sparkSession.createDataFrame([], "entry long, links long, leads_to long")
    links = found.groupBy("entry").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("entry").alias("a"), F.col("leads_to").alias("b")))
    entries = (entries.join(links, "entry", "left")
               .join(components, F.col("entry") == F.col("id"), "left")
               .select(F.col("embedding").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                       F.coalesce("component_id", "entry").alias("component")))
    return (vectors.join(entries, F.when(usable(), F.col("embedding")) == F.col("same"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all embeddings; keeping the rows with ``kept`` leaves one vector
    of each group."""
    shared_dir(spark)
    return near_duplicates(read_table(spark, source_dir, "embeddings"))

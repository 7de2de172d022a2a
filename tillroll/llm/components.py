"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, of every id in ``a`` or ``b`` of
    ``links``. Ids without a link to another id are left out.

    Alternates between two steps until nothing changes: every id links its larger
    neighbours to the smallest one, then its smaller neighbours. All links end at the
    component's smallest id, after about as many rounds as the logarithm of the longest
    path. Each round writes a checkpoint, so that a lost executor costs one round."""
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(both).where("a > b").distinct()
        links = _to_smallest(links).distinct().checkpoint()
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                links.select("b", "b").distinct())
        before = after


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each ``b`` of an ``a``, and ``a`` itself, to the smallest of them. Smallest ids are
    found in a grouping and joined back, so an id with very many links is spread out."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    others = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(smallest.select("a", F.col("low").alias("b"))).where("a != b")


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over the links ``a`` - ``b``."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (up := root[root] != root).any():
            root[up] = root[root[up]]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root

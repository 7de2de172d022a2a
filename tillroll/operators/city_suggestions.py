"""Standard names for city spellings that the lookup lacks, found by edit distance.

Two spellings within a distance of ``k`` become equal when at most ``k`` characters are deleted from
each. So spellings meet by what is left after deletions, and only those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import strip_ws
from tillroll.sources.tables import read_table

MOST_EDITS = 2


def deletions(text: Column, k: int) -> Column:
    """``text`` and everything that up to ``k`` deletions leave of it."""
    one_less = lambda s: F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
                                     lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))
    found, last = F.array(text), F.array(text)
    for _ in range(k):
        last = F.array_distinct(F.flatten(F.transform(last, one_less)))
        found = F.array_union(found, last)
    return found


def suggest_cities(stores: DataFrame, lookup: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """``city``, ``suggestion``, ``distance`` and ``n_stores`` for each city of ``stores`` that is no
    ``rawcity``. White space at the ends and case do not count. A city that is further than ``most_edits``
    from every spelling has no suggestion."""
    known = lookup.select(F.col("rawcity").alias("city")).distinct()
    cities = (stores.where("city IS NOT NULL").groupBy("city").agg(F.count_distinct("storeid").alias("n_stores"))
              .join(known, "city", "left_anti").withColumn("typed", F.lower(strip_ws("city"))))
    spellings = (lookup.where("rawcity IS NOT NULL AND standardcity IS NOT NULL")
                 .select(F.lower(strip_ws("rawcity")).alias("spelling"), F.col("standardcity").alias("suggestion")).distinct())
    left = cities.select("city", "typed", F.explode(deletions(F.col("typed"), most_edits)).alias("rest"))
    right = spellings.select("spelling", "suggestion", F.explode(deletions(F.col("spelling"), most_edits)).alias("rest"))
    nearest = (left.join(right, "rest").select("city", "typed", "spelling", "suggestion").distinct()
               .withColumn("distance", F.levenshtein("typed", "spelling")).where(F.col("distance") <= most_edits)
               .groupBy("city").agg(F.min(F.struct("distance", "suggestion")).alias("near")))
    return cities.join(nearest, "city", "left").select("city", "near.suggestion", "near.distance", "n_stores")


def city_lookup_suggestions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggestions for the cities of all current and incoming stores."""
    stores = [read_table(spark, source_dir, t).select("storeid", "city") for t in ("stores", "store_changes")]
    return suggest_cities(stores[0].union(stores[1]), read_table(spark, source_dir, "cities_lookup"))


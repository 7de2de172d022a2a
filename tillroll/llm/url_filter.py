"""URL filter: rules for hosts and paths, and a character model for all other URLs.

The URLs that a rule allows or blocks train two character models of variable order. Each
gives a character's chance after the three before it, smoothed by what shorter contexts
say wherever the longer one was seen rarely. A URL's score is the mean difference of the
two log-likelihoods per character, so long URLs are judged like short ones, and the
threshold lies between the scores of allowed and blocked URLs, nearer to the group that
varies less.

Everything is a DataFrame expression. Equal URLs are counted first; counts cover all
URLs. A very common run of characters is spread over ``SPREAD`` keys in the join.

Edge cases: a null URL and one without ``://`` have an empty host and path and are judged
by the model; ports and user names stay part of the host; if rules match no URL on one
side, the model cannot tell and allows; repeated rows get equal verdicts.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir
from tillroll.sources.tables import read_table

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
"""Verdict, and the host and path that it is for."""

ORDER = 4
"""A character is judged with up to ``ORDER - 1`` characters before it."""
SMOOTHING = 2.0
"""How many sightings of a context weigh as much as what shorter contexts say."""
SPREAD = 16
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of a URL."""
    part = lambda n: F.coalesce(F.regexp_extract(url, PARTS, n), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """``struct<verdict, rule>`` of the longest rule that fits, or null."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    found = [F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
             for verdict, rule in sorted(rules, key=lambda r: -len(r[1]))]
    return F.coalesce(*found)


def _grams(urls: DataFrame) -> DataFrame:
    """Each character of a URL with the ``ORDER - 1`` before it, also the end of the URL."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), "host", "path", F.lit("\x03"))
    places = F.sequence(F.lit(1), F.length("host") + F.length("path") + 1)
    return (urls.withColumn("place", F.explode(places)).withColumn("padded", padded)
            .withColumn("gram", F.substring("padded", F.col("place"), F.lit(ORDER))).drop("padded", "place"))


def character_model(urls: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: log of how much likelier its last character is after the others
    in allowed URLs than in blocked ones. Takes distinct URLs with ``host``, ``path``, the
    ``verdict`` of a rule or null, and their number of rows ``n``."""
    grams = _grams(urls).groupBy("gram").agg(*[
        F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in ("allow", "block")])

    def chance(verdict: str) -> Column:
        def with_context(shorter: Column, length: int) -> Column:
            of = lambda *by: F.sum(verdict).over(Window.partitionBy(*by))
            seen = of(F.substring("gram", ORDER - length + 1, length))
            context = of(F.substring("gram", ORDER - length + 1, length - 1))
            return (seen + SMOOTHING * shorter) / (context + SMOOTHING)

        return reduce(with_context, range(1, ORDER + 1), F.lit(1 / 256))

    return grams.select("gram", (F.log(chance("allow")) - F.log(chance("block"))).alias("ratio"))


def url_scores(urls: DataFrame) -> DataFrame:
    """``host``, ``path``, ``verdict``, ``n`` and the ``score`` of distinct URLs."""
    spread = F.pmod(F.xxhash64("host", "path"), F.lit(SPREAD)).alias("spread")
    model = character_model(urls).withColumn("spread", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return (_grams(urls).select("*", spread).join(model, ["gram", "spread"])
            .groupBy("host", "path", "verdict", "n").agg(F.avg("ratio").alias("score")))


def threshold(scores: DataFrame) -> float:
    """The score from which on a URL is allowed."""
    known = {r.verdict: r for r in scores.where("verdict IS NOT NULL").groupBy("verdict").agg(
        F.avg("score").alias("mean"), F.coalesce(F.stddev("score"), F.lit(0.0)).alias("spread")).collect()}
    if len(known) < 2:
        return float("-inf")
    allow, block = known["allow"], known["block"]
    a, b = allow.spread + 1e-9, block.spread + 1e-9
    return (allow.mean * b + block.mean * a) / (a + b)


def url_verdicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to fetch each page's URL: the verdict of the longest rule that fits it, and
    otherwise that of the character model, with its ``score``."""
    shared_dir(spark)
    host, path = url_parts(F.col("url"))
    pages = read_table(spark, source_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    urls = pages.groupBy("host", "path").agg(F.count("*").alias("n"))
    scores = url_scores(urls.withColumn("verdict", matching_rule(F.col("host"), F.col("path"))["verdict"])).checkpoint()
    least = threshold(scores)
    rule = matching_rule(F.col("host"), F.col("path"))
    modelled = F.when(F.col("score") >= least, "allow").otherwise("block")
    return (pages.join(scores.select("host", "path", "score"), ["host", "path"])
            .select("page_id", "host", "path", rule["rule"].alias("rule"),
                    F.coalesce(rule["verdict"], modelled).alias("verdict"), "score"))

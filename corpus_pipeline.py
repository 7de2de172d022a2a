"""Corpus preparation: from raw documents to a deduplicated, mixed and tokenizable corpus.

``STAGES`` lists the stages in order. Each takes (spark, docs, sf_dir) and returns a
DataFrame; the runner writes it as Parquet and reads it back for the next stage. All but
the last return the columns of ``documents``. The last returns the tokens of every document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, jaccard_join, language_id, mixing, repeated_text
from tillroll.session import run_dir
from tillroll.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (no text or no letter) and set ``lang`` to the
    predicted one. Documents between two languages stay, as both are wanted. Without any
    labelled text to learn from, ``lang`` stays as it is."""
    model = language_id.fit(docs)
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    if model is None:
        return docs
    return docs.withColumn("lang", language_id.judge(model)(F.col("text"))["lang_pred"])


def with_keys(docs: DataFrame) -> DataFrame:
    """Add ``_key``, never null and different for different documents: the id, or a hash of id
    and text where the id is missing or several rows have it. ``_alone`` tells that no other row
    has the id, so none has the key."""
    shared = docs.groupBy(F.struct("doc_id").alias("_id")).count().where("count > 1").select("_id").checkpoint()
    if shared.count() <= jaccard_join.MOST_BROADCAST:
        shared = F.broadcast(shared)
    return (docs.withColumn("_id", F.struct("doc_id")).join(shared.withColumn("_shared", F.lit(True)), "_id", "left")
            .withColumn("_alone", F.col("_shared").isNull())
            .withColumn("_key", F.coalesce(F.when(F.col("_alone"), F.col("doc_id")), F.xxhash64("doc_id", "text")))
            .drop("_id", "_shared"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest key, which is
    its id unless that is missing or shared. The keys of the others go to all tasks, up to
    ``MOST_BROADCAST`` of them, so that texts stay where they are; only rows that share an id move."""
    keyed = with_keys(docs)
    dropped = (jaccard_join.similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text"))
               .where("doc_id != component_id").select(F.col("doc_id").alias("_key")).distinct().checkpoint())
    if dropped.count() <= jaccard_join.MOST_BROADCAST:
        dropped = F.broadcast(dropped)
    kept = keyed.join(dropped, "_key", "left_anti")
    return kept.where("_alone").union(kept.where("NOT _alone").dropDuplicates(["_key"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of 100 bytes or more that an earlier document has. A character of
    which only a part was cut goes too, and documents of which nothing is left go."""
    keyed = with_keys(docs)
    left = (repeated_text.cut_repeats(keyed.select(F.col("_key").alias("doc_id"), "text"), as_text=True)
            .select(F.col("doc_id").alias("_key"), F.col("kept").alias("text")))
    return (keyed.drop("text").join(left, "_key")
            .where(F.length("text") > 0).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the target weights of their sources; some are taken twice."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and the ``token_ids`` of every document."""
    encode = bpe.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return docs.select("doc_id", "source", "lang", encode("text").alias("token_ids"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each over what the one before it kept."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

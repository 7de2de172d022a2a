"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, one binary classifier over hashed
byte trigrams tells the languages with a 1 from those with a 0. A text gets the language
whose codeword has the least weighted loss against the predicted bits, so single wrong
bits do not change the answer. If another codeword is almost as near, the text is
flagged as ambiguous.

The classifiers are fitted on a bounded sample: about ``per_language`` different texts of
each language, drawn by a hash of the text over all labelled rows. Every text is judged as a whole.

Edge cases: a null text and a text without a letter are ``und`` with score 0; rows without
a language are not learned from; without any labelled row everything is ``und``; repeated
rows get equal answers; ties go to the language that comes first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.flat_text import segment_sums, text_blocks
from tillroll.sources.tables import read_table

BUCKET_BITS = 16
UNKNOWN = "und"

FOLDED = np.full(256, 0x20, np.int64)
"""Bytes as the trigrams see them: letters in lower case, parts of other letters as they
are, everything else as a space."""
FOLDED[0x41:0x5B] = FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
FOLDED[0x80:] = np.arange(0x80, 0x100)


def trigram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each trigram of every text (with a space before and after it), and
    where each text's trigrams start."""
    rows = len(offsets) - 1
    folded = np.full(len(data) + 2 * rows, 0x20, np.int64)
    folded[np.arange(len(data)) + np.repeat(2 * np.arange(rows) + 1, np.diff(offsets))] = FOLDED[data]
    starts = offsets + 2 * np.arange(rows + 1)
    key = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) if len(folded) > 2 else np.zeros(0, np.int64)
    inner = np.ones(len(key), bool)
    inner[np.concatenate([starts[1:-1] - 1, starts[1:-1] - 2])] = False
    inner &= key != 0x202020
    counts = np.concatenate([[0], np.cumsum(inner)])
    bucket = (key[inner] * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - BUCKET_BITS)
    return bucket, counts[np.minimum(starts, len(key))]


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 for each language. Up to five languages get every way to
    divide them in two; more get the best of many random codes by smallest row distance."""
    if languages <= 5:
        columns = [c for c in product((1, -1), repeat=languages) if c[0] == 1 and -1 in c]
        return np.array(columns or [(1,) * languages]).T
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    codes = (rng.choice((-1, 1), (languages, bits)) for _ in range(200))
    return max(codes, key=lambda c: -(c @ c.T - 2 * bits * np.eye(languages)).max())


def bucket_counts(samples: DataFrame) -> DataFrame:
    """How often each bucket occurs in the texts of each ``lang``, as one row per task,
    language and bucket; sum them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, last, data, offsets in text_blocks(batch.column("text")):
                bucket, starts = trigram_buckets(data, offsets)
                lang = np.repeat(langs[first:last], np.diff(starts))
                for name in set(langs[first:last]):
                    totals.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                    totals[name] += np.bincount(bucket[lang == name], minlength=1 << BUCKET_BITS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                ["lang", "bucket", "n"])

    return samples.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")


class LanguageModel:
    """Codewords and the trigram weights of each bit's classifier."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.code = languages, codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        self.weights = np.array([
            np.log(share[bit > 0].mean(axis=0)) - np.log(share[bit < 0].mean(axis=0)) if (bit < 0).any()
            else np.ones(share.shape[1]) for bit in self.code.T], np.float32)
        # A bit counts for as much as its two sides differ in the sample.
        apart = np.abs(share @ self.weights.T.astype(float)).mean(axis=0)
        self.trust = apart / apart.sum()

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the nearest language, its score from 0 to 1, and that of the next."""
        bucket, starts = trigram_buckets(data, offsets)
        root = np.sqrt(np.maximum(np.diff(starts), 1))
        margin = np.stack([segment_sums(w[bucket], starts) / root for w in self.weights], axis=1)
        loss = np.stack([np.logaddexp(0, -margin * word) @ self.trust for word in self.code], axis=1)
        near = np.exp(loss.min(axis=1, keepdims=True) - loss)
        near /= near.sum(axis=1, keepdims=True)
        second = np.sort(near, axis=1)[:, -2] if near.shape[1] > 1 else np.zeros(len(near))
        return loss.argmin(axis=1), near.max(axis=1), second


def fit(labelled: DataFrame, per_language: int = 2000) -> LanguageModel | None:
    """Fit on about ``per_language`` different texts of each value of ``lang``, or on all if it has
    fewer; None without rows. Copies of a text count once, so they can't crowd out a language."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / max(n, 1))])
    rows = (bucket_counts(labelled.where(draw < share[F.col("lang")]).distinct())
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return None
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    at = np.searchsorted(languages, rows["lang"].to_pylist())
    counts[at, rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return LanguageModel(languages, counts)


def judge(model: LanguageModel | None, ambiguous_within: float = 0.1) -> Callable[[Column], Column]:
    """A column function from texts to ``struct<lang_pred, score, ambiguous>``. A text is
    ambiguous if the next language's score is within ``ambiguous_within`` of the best."""
    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.predict(data, offsets) for _, _, data, offsets in text_blocks(texts)]
            best, score, second = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.zeros(0, int)] * 3
            yield pa.StructArray.from_arrays(
                [pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(score, pa.float64()),
                 pa.array(score - second < ambiguous_within)], ["lang_pred", "score", "ambiguous"])

    def column(text: Column) -> Column:
        none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
        if model is None:
            return none
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(none)

    return column


def held_out() -> Column:
    """True for a third of all documents, by their id; the model never learns from these."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from two thirds of the
    labelled documents; ``held_out`` marks the others, on which accuracy can be measured."""
    documents = read_table(spark, source_dir, "documents")
    judged = judge(fit(documents.where(~held_out())))
    return (documents.select("doc_id", held_out().alias("held_out"), judged(F.col("text")).alias("judged"))
            .select("doc_id", "held_out", "judged.*"))

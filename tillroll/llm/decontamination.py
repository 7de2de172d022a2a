"""Find benchmark items inside documents, with one Aho-Corasick automaton over all of them.

Questions and answers are reduced to their words. Each run of ``window`` words is a pattern, and a
shorter item is one pattern as a whole. Words are the letters of the automaton: each word of the
benchmark has a character of its own, so a pattern has ten letters instead of sixty, and the place of
a match is the number of a word. A document is scanned once. Words with a match are mapped back to
character offsets of the original text.

A benchmark is small beside a corpus, but nothing relies on it: it is cut into parts of about
``PART_WORDS`` words, each with an automaton that fits into a task, and documents
are scanned once per part. Items longer than ``PIECE_WORDS`` are cut into overlapping pieces.

Edge cases: null and empty texts, and texts without a word, have no words and match nothing, on either
side. Texts of any length are scanned whole. Repeated documents each give a row; repeated items count once.
Items without an id count as one with an empty id. An empty benchmark finds nothing, an empty
table of documents gives no rows. Other columns of the tables play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.plain_words import WORD, words_of
from tillroll.session import run_dir
from tillroll.sources.tables import read_table

WINDOW = 10
PART_WORDS = 200_000
PIECE_WORDS = 50_000

RANGES = "array<struct<start: long, end: long>>"


class Matcher:
    """One automaton over (item, words separated by spaces) pairs."""

    def __init__(self, items: tuple[tuple[str, bytes], ...], window: int):
        self.letters: dict[bytes, str] = {}
        patterns: dict[str, set[str]] = {}
        for item, text in items:
            words = text.split()
            coded = "".join([self.letters.setdefault(w, self._letter()) for w in words])
            for start in range(max(1, len(coded) - window + 1)):
                patterns.setdefault(coded[start:start + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, of in patterns.items():
            if pattern:
                self.automaton.add_word(pattern, (len(pattern), of))
        self.automaton.make_automaton()

    def _letter(self) -> str:
        """The character for the next new word; 0 stands for all words that no item has."""
        number = len(self.letters) + 1
        return chr(number if number < 0xD800 else number + 0x800)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words inside matches, in order and apart from each other, and the items."""
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if not len(self.automaton):
            return runs, items
        get = self.letters.get
        for last, (length, of) in self.automaton.iter("".join([get(w, "\0") for w in words])):
            runs.append((last + 1 - length, last + 1))
            items |= of
        return joined(runs), items


def joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as runs that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


@lru_cache(maxsize=1)
def matcher(items: tuple[tuple[str, bytes], ...], window: int) -> Matcher:
    """The automaton of a part, which a Python worker keeps from task to task."""
    return Matcher(items, window)


def benchmark_pieces(benchmark: DataFrame, window: int) -> DataFrame:
    """``item``, ``words`` and their number ``n`` for every different item with a word, in pieces that
    overlap by all but one word of a window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text"), strict=True):
                words = words_of(text.as_py())
                pieces = [words[a:a + PIECE_WORDS + window - 1] for a in range(0, max(1, len(words) - window + 1), PIECE_WORDS)]
                yield pa.RecordBatch.from_pydict({"item": [item] * len(pieces), "words": [b" ".join(p) for p in pieces],
                                                  "n": [len(p) for p in pieces]})

    folder = run_dir(benchmark.sparkSession, "benchmark-words")
    (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text"))
     .mapInArrow(cut, "item string, words binary, n long").where("n > 0").distinct().write.parquet(folder))
    return benchmark.sparkSession.read.parquet(folder)


def found_items(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_words: int = PART_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``word_runs`` (numbers of the words that lie in an item's
    window), ``passages`` (the same as character offsets of its text) and the sorted ``items``."""
    spark = documents.sparkSession
    pieces = benchmark_pieces(benchmark, window)
    parts = max(1, -(-(pieces.agg(F.sum("n")).first()[0] or 0) // part_words))
    found = documents.select("doc_id", F.col("text").cast("binary").alias("text"),
                             F.array().cast(RANGES).alias("word_runs"), F.array().cast("array<string>").alias("items"))
    for number in range(parts):
        last = number == parts - 1
        rows = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == number).collect()
        part = tuple(sorted((r.item, bytes(r.words)) for r in rows))
        found = found.mapInArrow(scanner(part, window, last), "doc_id long, " + (
            f"n_words long, passages {RANGES}, " if last else "text binary, ") + f"word_runs {RANGES}, items array<string>")
        if not last:
            # A table between two parts keeps one automaton at a time in memory.
            folder = run_dir(spark, "scanned-part")
            found.write.parquet(folder)
            found = spark.read.parquet(folder)
    return found


def scanner(part: tuple[tuple[str, bytes], ...], window: int, last: bool):
    """Scan documents for one part of the benchmark and add to what earlier parts found."""
    word = re.compile(WORD)
    places = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def offsets(text: bytes, runs: list[tuple[int, int]]) -> list[dict]:
        spans = [m.span() for m in word.finditer(text.decode())] if runs else []
        return [{"start": spans[a][0], "end": spans[b - 1][1]} for a, b in runs]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = matcher(part, window)
        for batch in batches:
            n_words, word_runs, items, passages = [], [], [], []
            for text, old_runs, old_items in zip(batch.column("text"), batch.column("word_runs").to_pylist(),
                                                 batch.column("items").to_pylist(), strict=True):
                text = text.as_py() or b""
                words = words_of(text)
                runs, of = match.scan(words)
                if old_runs:
                    runs, of = joined(runs + [(r["start"], r["end"]) for r in old_runs]), of | set(old_items)
                n_words.append(len(words))
                word_runs.append([{"start": a, "end": b} for a, b in runs])
                items.append(sorted(of))
                if last:
                    passages.append(offsets(text, runs))
            more = {"n_words": pa.array(n_words, pa.int64()), "passages": pa.array(passages, places)} if last else {"text": batch.column("text")}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **more, "word_runs": pa.array(word_runs, places),
                                              "items": pa.array(items, pa.list_(pa.string()))})

    return scan


def contaminated_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and which items."""
    hit = F.aggregate("word_runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "passages")

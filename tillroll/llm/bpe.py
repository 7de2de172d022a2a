"""Byte-level BPE encoding and decoding with batched merge rounds.

Texts are cut into words by the tokenizer's split pattern. The distinct new words of a
block lie in one flat array of symbols. In each round, binary search over the sorted
pair keys gives the rank of every neighbouring pair, every word merges all occurrences
of its lowest-ranked pair, and words without a mergeable pair are done. A task keeps
the ids of words that it has seen, up to a bound, so a common word is merged once.

The vocabulary is a ``tokenizers`` JSON file of kind byte-level BPE. Its text travels
to the tasks with the function, so executors need no file of their own.

Edge cases: a null or empty text has no ids; null ids decode to an empty text; ids
outside the vocabulary are skipped; bytes that form no valid UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.flat_text import ranges, segment_sums, text_blocks, tidy
from tillroll.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level BPE vocabularies of this kind cut text into words."""

KNOWN_WORDS = 150_000
"""Words whose ids a task keeps before it starts anew."""

BLOCK_CHARS = 1_000_000
BLOCK_IDS = 500_000
"""Characters encoded and ids decoded at a time; one longer text is a block of its own."""

MERGE_CHARS = 250_000
"""Characters of new words merged at a time; one longer word is merged alone."""

NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    visible Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class Words(dict):
    """Word -> number; a new word gets the next number and waits to be merged."""

    def __init__(self):
        super().__init__()
        self.waiting: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.waiting.append(word)
        return number


class BytePairCodec:
    """Encodes and decodes with the vocabulary of one tokenizer file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        symbols = byte_symbols()
        self.byte_ids = np.array([vocab[s] for s in symbols], np.int64)
        self.size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.split = regex.compile(SPLIT)
        of_symbol = {s: b for b, s in enumerate(symbols)}
        pieces = [b""] * self.size
        for token, i in vocab.items():
            pieces[i] = bytes(of_symbol[c] for c in token)
        for token, i in self.added.items():
            pieces[i] = token.encode()
        self.piece_offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.forget()

    def forget(self) -> None:
        """Drop the words seen so far."""
        self.words, self.ids = Words(), np.zeros(0, np.int32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for token, i in self.added.items():
            self.words[token + "\0added"] = len(self.words)
            self._learn(np.array([i]), np.array([1]))

    def _learn(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one word after the other, and how many each word has."""
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.array([len(b) for b in coded])
        symbol = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            key = symbol[:-1] * self.size + symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.full(len(symbol), NO_RANK)
            rank[:-1] = np.where((self.keys[at] == key) & (word[:-1] == word[1:]), self.order[at], NO_RANK)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.append(starts, len(word)))
            best = np.repeat(lowest, lengths)
            over = best == NO_RANK
            if over.any():
                done.append((word[over], symbol[over]))
                symbol, word, rank, best = (x[~over] for x in (symbol, word, rank, best))
            hit = np.flatnonzero(rank == best)
            if not len(hit):
                continue
            # In a run like "aaaa" the pairs overlap: from the left, every second one merges.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))) % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            symbol, word = symbol[keep], word[keep]
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        word, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _merge_waiting(self) -> None:
        waiting, self.words.waiting = self.words.waiting, []
        ends = np.cumsum([len(w) for w in waiting])
        first = 0
        while first < len(waiting):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + MERGE_CHARS, "right")))
            self._learn(*self.merge(waiting[first:last]))
            first = last

    def _numbers(self, text: str) -> list[int]:
        """The word numbers of a text, whose added tokens are cut out first."""
        number = self.words.__getitem__
        out: list[int] = []
        for part in self.cut.split(text) if any(t in text for t in self.added) else (text,):
            if part in self.added:
                out.append(number(part + "\0added"))
            else:
                out.extend(map(number, self.split.findall(part)))
        return out

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, one text after the other, and where each text starts."""
        out, counts, first = [], [], 0
        while first < len(texts):
            last, chars = first, 0
            numbers: list[np.ndarray] = []
            while last < len(texts) and (chars < BLOCK_CHARS or last == first):
                numbers.append(np.array(self._numbers(texts[last] or ""), np.int64))
                chars += len(texts[last] or "")
                last += 1
            self._merge_waiting()
            flat = np.concatenate(numbers)
            lengths = self.lengths[flat]
            out.append(self.ids[ranges(self.starts[flat], lengths)])
            counts.append(segment_sums(lengths, np.cumsum([0, *map(len, numbers)])))
            if len(self.words) > KNOWN_WORDS:
                self.forget()
            first = last
        counts = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        return np.concatenate(out) if out else np.zeros(0, np.int32), np.concatenate([[0], np.cumsum(counts)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of the ids between consecutive offsets."""
        out, first = [], 0
        while first < len(offsets) - 1:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_IDS, "right")) - 1)
            out += self._decode_block(ids[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last
        return out

    def _decode_block(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        known = (ids >= 0) & (ids < self.size)
        ids = np.where(known, ids, 0)
        lengths = np.where(known, np.diff(self.piece_offsets)[ids], 0)
        data = self.piece_bytes[ranges(self.piece_offsets[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=2)
def codec(spec: str) -> BytePairCodec:
    return BytePairCodec(spec)


def encoder(tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function from texts to their token ids."""
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids, offsets = codec(spec).encode(texts.to_pylist())
            yield pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
        codec(spec).forget()

    return encode


def decoder(tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function from token ids to their text."""
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            yield pa.array(codec(spec).decode(ids, offsets.astype(np.int64)), pa.string())

    return decode


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, the ``token_ids`` of every document's text and the text ``decoded`` from them. One
    worker with one vocabulary does both, a block of texts at a time."""
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, _, _ in text_blocks(batch.column("text"), BLOCK_CHARS):
                part = batch.slice(first, last - first)
                ids, offsets = codec(spec).encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32())),
                     pa.array(codec(spec).decode(ids, offsets), pa.string())], ["doc_id", "token_ids", "decoded"])
        codec(spec).forget()

    return documents.select("doc_id", "text").mapInArrow(tidy(code), "doc_id long, token_ids array<int>, decoded string")


def token_digests_job(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the decoded text, by
    which two tokenizer versions or two runs can be compared without storing the ids.

    ``tokenizer_file`` defaults to the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = round_trip(read_table(spark, source_dir, "documents"), tokenizer_file)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

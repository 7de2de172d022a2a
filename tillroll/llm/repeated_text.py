"""Remove passages that occurred before, down to single bytes, with suffix arrays.

A byte goes if it lies in a string of ``span`` bytes that also starts earlier in the corpus,
where documents come in the order of their ids. The work is cut so that equal strings meet:

1. Every string of ``span`` bytes is known by the smallest hash among its runs of ``GRAM``
   bytes. Neighbouring strings mostly share that run and form one unit. Units with the
   same run meet; of equal units all but the first are repeats as a whole.
2. Different units around the same run may still share some strings. Their text goes into
   suffix arrays, built by induced sorting for many units at a time. Neighbours in the
   array with a common prefix of ``span`` bytes are equal strings, and all but the first of
   these are repeats.
3. Repeats are gathered by document, and the covered bytes are cut out.

Edge cases: a null text is empty; texts under ``span`` bytes lose nothing; repeated rows of
one document count as one and keep the same text; where an id has several texts, they
are ordered by a hash; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.flat_text import ranges, text_blocks, tidy, whole_runs
from tillroll.llm.suffix_array import FACTOR, gram_hashes, permuted_common_prefixes, suffix_array
from tillroll.session import shared_dir
from tillroll.sources.tables import read_table

GRAM = 20
"""Shorter runs make fewer units, but more different ones with the same run."""
SHARD_BYTES = 1 << 20
"""Text in one suffix array; a single group of units may exceed it."""
MOST_UNITS = 200_000
WINDOW_BYTES = 1 << 20
"""Text hashed at a time."""
PLACE_BITS = 40
"""A place holds a hash of the text above this many bits of the position in it."""

UNIT = "gram long, unit long, doc_id long, place long, n int"
REPEAT = "doc_id long, place long, n int"


def units(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Units of strings that share their smallest gram: hash of the gram, hash of the unit, its
    first string's position and how many strings it has."""
    none = tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    if len(data) < span:
        return none
    hashes = gram_hashes(data, keep=(1 << GRAM.bit_length() - 1, 64))
    half = hashes.pop(1 << GRAM.bit_length() - 1)
    grams = half[:len(data) - GRAM + 1] * FACTOR ^ half[len(half) - (len(data) - GRAM + 1):]
    grams ^= grams >> np.uint64(32)
    place_mask = np.uint64((1 << len(grams).bit_length()) - 1)
    smallest = grams & ~place_mask | np.arange(len(grams), dtype=np.uint64)
    width, size = span - GRAM + 1, 1
    while 2 * size <= width:
        smallest = np.minimum(smallest[:-size], smallest[size:])
        size *= 2
    if size < width:
        smallest = np.minimum(smallest[:size - width], smallest[width - size:])
    lengths = np.diff(offsets)
    string = ranges(offsets[:-1], np.maximum(lengths - span + 1, 0))
    if not len(string):
        return none
    at = (smallest[string] & place_mask).astype(np.int64)
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (np.diff(string) != 1)))
    n = np.diff(np.append(first, len(at)))
    start, at = string[first], at[first]
    # A unit's text is covered by its first and last string, and each of these by two runs of 64.
    whole = (n * span + (at - start)).astype(np.uint64)
    for end in (start, start + n - 1):
        for part in (end, end + span - 64):
            whole = (whole ^ hashes[64][part]) * FACTOR
            whole ^= whole >> np.uint64(32)
    return grams[at], whole, start, n


def windows(column: pa.Array, span: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, bytes skipped, bytes, row offsets in them). A longer text comes in
    several windows, each skipping more of it; every string of ``span`` bytes starts in one of them."""
    for first, last, data, offsets in text_blocks(column, WINDOW_BYTES):
        if last > first + 1 or len(data) <= WINDOW_BYTES + span:
            yield first, 0, data, offsets
            continue
        for start in range(0, len(data) - span + 1, WINDOW_BYTES):
            part = data[start:start + WINDOW_BYTES + span - 1]
            yield first, start, part, np.array([0, len(part)])


def document_units(documents: DataFrame, span: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, above = batch.column("doc_id"), batch.column("above").to_numpy()
            for first, skipped, data, offsets in windows(batch.column("text"), span):
                gram, unit, start, n = units(data, offsets, span)
                row = np.searchsorted(offsets, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(unit.view(np.int64)), ids.take(pa.array(row + first)),
                     pa.array(above[row + first] + skipped + start - offsets[row]), pa.array(n.astype(np.int32))],
                    ["gram", "unit", "doc_id", "place", "n"])

    return documents.mapInArrow(tidy(cut), UNIT)


def whole_repeats(found: DataFrame) -> DataFrame:
    """Step 1: rows of repeated units, with a null ``gram``, and the first of each of the
    different units around one gram, with that ``gram``."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only two rows are held from batch to batch: the last gram's first unit and its last
        # one. ``sent`` tells whether they are among the results already.
        held, sent = None, np.zeros(0, bool)
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            gram, unit, place = (table[c].to_numpy() for c in ("gram", "unit", "place"))
            doc = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            same_gram = np.append(False, gram[1:] == gram[:-1])[:len(gram)]
            new = ~(same_gram & np.append(False, unit[1:] == unit[:-1])[:len(gram)])
            leader = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            repeat = (doc != doc[leader]) | (place != place[leader])
            group = np.cumsum(~same_gram) - 1
            open_ = new & (np.bincount(group, new)[group] > 1)
            done = np.append(sent, np.zeros(len(new) - len(sent), bool))
            rows = np.flatnonzero((repeat | open_) & ~done)
            out = table.select(["gram", "doc_id", "place", "n"]).take(pa.array(rows)).combine_chunks()
            yield from out.set_column(0, "gram", pa.array(gram[rows], mask=repeat[rows])).to_batches()
            if len(gram):
                last = np.unique([np.searchsorted(group, group[-1]), leader[-1]])
                held, sent = table.take(pa.array(last)).combine_chunks().to_batches()[0], (open_ | done)[last]

    return (found.repartition("gram").sortWithinPartitions("gram", "unit", "doc_id", "place")
            .mapInArrow(tidy(judge), "gram long, doc_id long, place long, n int"))


def by_document(rows: DataFrame, documents: DataFrame, columns: list[str]) -> DataFrame:
    """The documents, each with its rows as the array ``found``."""
    above = F.shiftright("place", PLACE_BITS)
    found = (rows.groupBy(F.col("doc_id").alias("_id"), above.alias("_above"))
             .agg(F.collect_list(F.struct(*columns)).alias("found")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.shiftright("above", PLACE_BITS) == F.col("_above"))
    return documents.join(found, same, "left").drop("_id", "_above")


def single_strings(parts: pa.RecordBatch, span: int) -> Iterator[pa.RecordBatch]:
    """The strings of ``span`` bytes in each part, with a hash of the string as ``gram``."""
    for doc_id, place, part in zip(parts["doc_id"], parts["place"].to_pylist(), parts["part"].to_pylist(), strict=True):
        start = np.arange(len(part) - span + 1)
        hashes = gram_hashes(np.frombuffer(part, np.uint8), keep=(64,))[64]
        gram = hashes[start] * FACTOR ^ hashes[start + span - 64]
        yield pa.RecordBatch.from_arrays(
            [pa.array(gram.view(np.int64)), pa.array([doc_id.as_py()] * len(start), pa.int64()), pa.array(place + start),
             pa.array([part[i:i + span] for i in start], pa.binary())], ["gram", "doc_id", "place", "part"])


def unit_texts(open_units: DataFrame, documents: DataFrame, span: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("found").is_valid())
            found = batch.column("found")
            row = pc.list_parent_indices(found)
            gram, place, n, common = found.flatten().flatten()
            starts = place.to_numpy() & ((1 << PLACE_BITS) - 1)
            texts = batch.column("text").cast(pa.binary())
            held, last = b"", -1
            parts = []
            for r, start, size in zip(row.to_numpy().tolist(), starts.tolist(), n.to_numpy().tolist(), strict=True):
                if r != last:
                    held, last = texts[r].as_py(), r
                parts.append(held[start:start + size + span - 1])
            table = pa.RecordBatch.from_arrays([gram, batch.column("doc_id").take(row), place, pa.array(parts, pa.binary())],
                                               ["gram", "doc_id", "place", "part"])
            yield table.filter(pc.invert(common))
            yield from single_strings(table.filter(common), span)

    # A gram with very many different units would fill one task. Its strings are sent one by
    # one, to meet by their whole content.
    common = open_units.groupBy("gram").count().where(F.col("count") > MOST_UNITS).select(F.col("gram").alias("_gram"))
    open_units = (open_units.join(common, F.col("gram") == F.col("_gram"), "left")
                  .withColumn("common", F.col("_gram").isNotNull()).drop("_gram"))
    # Documents without open units are left out in cut(): a filter here would change how the texts
    # are read, and Spark could not use their shuffle again where the repeats are cut out.
    return (by_document(open_units, documents, ["gram", "place", "n", "common"])
            .select("doc_id", "text", "found").mapInArrow(tidy(cut), "gram long, doc_id long, place long, part binary"))


def repeats_in(table: pa.Table, span: int) -> pa.RecordBatch:
    """Step 2 for one shard: the strings of its units that start earlier in another one."""
    parts = table["part"].to_pylist()
    text = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8).astype(np.int64) + 1
    text = np.append(text, 0)
    lengths = np.array([len(p) for p in parts])
    starts = np.cumsum(lengths + 1) - lengths - 1
    order = suffix_array(text, span)
    common = permuted_common_prefixes(text, order, span)
    # Strings must lie within a unit. Equal strings are neighbours in the array.
    part = np.minimum(np.searchsorted(starts, order, "right") - 1, len(parts) - 1)
    whole = order + span <= starts[part] + lengths[part]
    group = np.cumsum(common[order] < span)[whole]
    at, part = order[whole], part[whole]
    doc = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()[part]
    place = table["place"].to_numpy()[part] + at - starts[part]
    by_age = np.lexsort((place, doc, group))
    group, doc, place, at, part = (x[by_age] for x in (group, doc, place, at, part))
    first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1])[:len(group)], np.arange(len(group)), 0))
    repeat = np.flatnonzero((doc != doc[first]) | (place != place[first]))
    repeat = repeat[np.argsort(at[repeat])]
    at, place, part = at[repeat], place[repeat], part[repeat]
    run = np.flatnonzero(np.append(True, np.diff(at) != 1)[:len(at)])
    return pa.RecordBatch.from_arrays(
        [table["doc_id"].combine_chunks().take(pa.array(part[run])), pa.array(place[run]),
         pa.array(np.diff(np.append(run, len(at))).astype(np.int32))], ["doc_id", "place", "n"])


def partial_repeats(texts: DataFrame, span: int) -> DataFrame:
    """Step 2: repeated strings of units that are not equal as a whole."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "gram", MOST_UNITS, keep_first=True):
            table = table.combine_chunks()
            gram = table["gram"].to_numpy()
            sizes = np.cumsum(pc.binary_length(table["part"]).to_numpy())
            ends = np.flatnonzero(np.append(gram[1:] != gram[:-1], True)) + 1
            shard = sizes[ends - 1] // SHARD_BYTES
            ends = ends[np.append(shard[1:] != shard[:-1], True)]
            for first, last in zip([0, *ends[:-1]], ends, strict=True):
                yield repeats_in(table.slice(first, last - first), span)

    return texts.repartition("gram").sortWithinPartitions("gram", "doc_id", "place").mapInArrow(tidy(sort), REPEAT)


def cut_repeats(documents: DataFrame, span: int = 100, as_text: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` (start and end byte) and the ``kept`` bytes of
    each document; with ``as_text`` these as text, without the bytes of characters that were cut apart."""
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "above", F.shiftleft(F.pmod(F.xxhash64("text"), F.lit(1 << 20)), PLACE_BITS))
    first = whole_repeats(document_units(documents, span)).checkpoint()
    texts = unit_texts(first.where("gram IS NOT NULL"), documents, span)
    repeats = first.where("gram IS NULL").select("doc_id", "place", "n").union(partial_repeats(texts, span))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, spans, kept = [], [], []
            for text, found in zip(batch.column("text").cast(pa.binary()), batch.column("found"), strict=True):
                text = text.as_py()
                edges: list[tuple[int, int]] = []
                if found.is_valid:
                    place, n = (x.to_numpy() for x in found.values.flatten())
                    start = place & ((1 << PLACE_BITS) - 1)
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n + span - 1, -1)
                    gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
                    turns = np.flatnonzero(gone[1:] != gone[:-1])
                    edges = list(zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True))
                size.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in edges])
                left = b"".join(text[a:b] for a, b in zip([0, *[b for _, b in edges]], [*[a for a, _ in edges], len(text)], strict=True))
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string() if as_text else pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    return by_document(repeats, documents, ["place", "n"]).select("doc_id", "text", "found").mapInArrow(tidy(cut), f"doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept {'string' if as_text else 'binary'}")


def repeated_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier text, in how many places, and a digest
    of what is left."""
    shared_dir(spark)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return cut_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

"""SimHash fingerprints of documents, and a search for near ones in permuted block tables.

A text's terms are its pairs of neighbouring words. Each term's hash votes on every bit
of the fingerprint, once for each time the term occurs, and a bit is set if more than
half of the votes are for it. Texts that share many terms agree in many bits.

``near_fingerprints`` finds all fingerprints within a Hamming radius: two that differ in
at most ``radius`` bits agree in whole in one of ``radius + 1`` blocks, so each table
holds the fingerprints with another block in front and joins on it.

Everything is a DataFrame expression. Votes are summed for several bits at a time in the
lanes of a long integer, right for up to four billion terms in a text.

Edge cases: null texts count as empty; an empty text has one empty term; equal texts have
equal fingerprints; repeated rows are documents of their own, ordered by id and text; a
single document is its own next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir
from tillroll.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
HASHES = 4
"""A fingerprint has this many times 64 bits."""
BITS = 64 * HASHES
PART_BITS = 15
"""Votes are first summed for parts of a text of 2 to the power of this many terms."""
BLOCK_ROWS = 1000
MOST_BLOCKS = 10_000


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys``, which tell the rows apart, and the ``fingerprint`` of each row's text as an
    array of long integers."""
    words = F.split(F.col(text), SPACES)
    pairs = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))).alias("b"))
    terms = texts.select(*keys, F.posexplode(pairs).alias("part", "term")).select(
        *keys, F.shiftright("part", PART_BITS).alias("part"),
        *[F.xxhash64("term.a", "term.b", F.lit(n)).alias(f"hash{n}") for n in range(HASHES)])
    # Four bits' votes fit in one long for a part of a text: sum b holds those of the bits
    # b, b + 16, b + 32 and b + 48. The parts' sums are added in lanes of twice the width.
    parts = terms.groupBy(*keys, "part").agg(F.count("*").alias("votes"), *[
        F.sum(F.shiftright(f"hash{n}", b).bitwiseAND(0x0001000100010001)).alias(f"votes{n}_{b}")
        for n in range(HASHES) for b in range(16)])
    votes = parts.groupBy(*keys).agg(F.sum("votes").alias("votes"), *[
        F.sum(F.shiftrightunsigned(f"votes{n}_{b}", 16 * odd).bitwiseAND(0x0000FFFF0000FFFF)).alias(f"votes{n}_{b + 16 * odd}")
        for n in range(HASHES) for b in range(16) for odd in (0, 1)])

    def bit(count: Column, place: int) -> Column:
        return F.when(count * 2 > F.col("votes"), F.lit(1 << place if place < 63 else -(1 << 63))).otherwise(F.lit(0))

    def word(n: int) -> Column:
        sums = [(b, F.col(f"votes{n}_{b}")) for b in range(32)]
        bits = [x for b, s in sums for x in (bit(s.bitwiseAND(0xFFFFFFFF), b), bit(F.shiftrightunsigned(s, 32), b + 32))]
        return reduce(Column.bitwiseOR, bits)

    return votes.select(*keys, F.array(*map(word, range(HASHES))).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits of two fingerprints."""
    return sum((F.bit_count(a[n].bitwiseXOR(b[n])) for n in range(1, HASHES)), F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal texts, about a half for texts without common terms."""
    return 1 - distance(a, b) / BITS


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[n]), 16, "0") for n in range(HASHES)]))


def near_fingerprints(fingerprints: DataFrame, radius: int = 7) -> DataFrame:
    """All pairs of different values of ``fingerprint`` at most ``radius`` bits apart, as
    ``a``, ``b`` and ``bits``. Documents with equal fingerprints are one value here."""
    if not 0 <= radius < BITS // 16:
        raise ValueError(f"radius must be from 0 to {BITS // 16 - 1}")
    values = fingerprints.select("fingerprint").distinct()
    width = BITS // (radius + 1)
    bits = F.concat(*[F.lpad(F.bin(F.col("fingerprint")[n]), 64, "0") for n in range(HASHES)])
    blocks = F.transform(F.sequence(F.lit(0), F.lit(radius)), lambda k: F.struct(
        k.alias("table"), F.xxhash64(F.substring(bits, k * width + 1, F.lit(width))).alias("front")))
    tables = values.select("fingerprint", F.explode(blocks).alias("block")).select("fingerprint", "block.*")
    left, right = (tables.select("table", "front", F.col("fingerprint").alias(x)) for x in "ab")
    return (left.join(right, ["table", "front"]).where(F.col("a") < F.col("b"))
            .select("a", "b", distance(F.col("a"), F.col("b")).alias("bits"))
            .where(F.col("bits") <= radius).distinct())


def in_blocks(documents: DataFrame) -> DataFrame:
    """Add ``block``: rows in blocks of about ``BLOCK_ROWS`` by ascending ``doc_id``."""
    span = documents.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).first()
    low, high = span.low or 0, span.high or 0
    width = max(1, (high - low + 1) * BLOCK_ROWS // max(span.n, 1), (high - low) // MOST_BLOCKS + 1)
    return documents.withColumn("block", F.coalesce(F.floor((F.col("doc_id") - low) / width), F.lit(-1)))


def with_next(rows: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``place``, the row's place in its ``block`` by ``order``, and ``name``: ``value`` of
    the next row over all blocks. After the last row comes the first. ``order`` must
    settle ``value``."""
    by_block = Window.partitionBy("block").orderBy(*order)
    here = rows.select("*", F.row_number().over(by_block).alias("place"), F.lead(F.struct(value)).over(by_block).alias("_next"))
    # The last row of a block needs the first of the next one: one row per block.
    firsts = rows.groupBy("block").agg(F.min(F.struct(*order)).alias("first"))
    ring = Window.orderBy("block")
    start = F.first("first").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    links = firsts.select(F.col("block").alias("_block"), F.coalesce(F.lead("first").over(ring), start).alias("_first"))
    values = rows.select(F.struct(*order).alias("_row"), F.struct(value).alias("_value"))
    # There are at most MOST_BLOCKS links of a few numbers each, so all tasks can have them.
    links = (F.broadcast(links).join(values, F.col("_first").eqNullSafe(F.col("_row"))).dropDuplicates(["_block"])
             .select("_block", "_value"))
    return (here.join(links, F.col("block") == F.col("_block"), "left")
            .withColumn(name, F.coalesce("_next", "_value")[value]).drop("_next", "_block", "_value"))


def document_fingerprints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and a copy of it whose second half is replaced by the
    start of the next document, to show how likeness falls with edits: ``near_edited``
    compares the document with that copy, ``near_next`` with the next document."""
    shared_dir(spark)
    documents = read_table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    documents = in_blocks(documents.withColumn("text_hash", F.xxhash64("text")))
    chars = F.length("text")
    kept, new = F.ceil(chars / 2).cast("int"), F.floor(chars / 2).cast("int")
    edited = with_next(documents, ["doc_id", "text_hash"], "text", "next_text").select(
        "doc_id", "block", "place", "text", chars.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), kept), F.substring("next_text", F.lit(1), new)).alias("edited"))
    sides = edited.select(
        "doc_id", "block", "place", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("side", "text"))
    keys = ["doc_id", "block", "place", "n_chars", "edited_sha256"]
    of_side = lambda side: F.max(F.when(F.col("side") == side, F.col("fingerprint")))
    both = (fingerprints(sides, [*keys, "side"]).groupBy(*keys)
            .agg(of_side(0).alias("own"), of_side(1).alias("changed")).checkpoint())
    return with_next(both.withColumnRenamed("place", "at"), ["doc_id", "at"], "own", "next").select(
        "doc_id", "n_chars", "edited_sha256", as_hex(F.col("own")).alias("fingerprint"),
        as_hex(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))

"""Similarity join of documents: groups of texts whose sets of word n-grams overlap.

Two documents are linked if the Jaccard similarity of their shingle sets reaches a
threshold. No link between different texts is lost:

1. A pass counts hashed shingles in a table of fixed size, to tell common ones from rare.
2. Another pass reduces every text to its set's hash, a bitmap and its rarest shingles. Copies
   become one set. Sets with the same smallest shingle meet with their texts, and each joins the
   first earlier one that it is similar to. Thousands of near copies shrink to a few groups this way.
3. Similar sets share one of their rarest shingles. Where sets of different groups share
   some, each is compared with some sets of a larger group, which joins groups of one family.
   No link depends on it; it leaves fewer pairs to the trees.
4. Sets of groups that are still apart and share a rare shingle meet in signature trees,
   which return the pairs that may be similar. These are compared exactly, and connected
   components join all links.

Edge cases: documents without words (null, empty or blank) have no shingles and link with
nothing; fewer words than a shingle has form one shingle; copies are linked; repeated rows
are documents with the same id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.flat_text import IS_SPACE, text_blocks, tidy, whole_runs
from tillroll.llm.signature_tree import possible_pairs, signature
from tillroll.session import run_dir, shared_dir
from tillroll.sources.tables import read_table

COUNTER_BITS = 16
FAMILY_ROUNDS = 1
"""How often step 3 is done. More rounds leave fewer pairs to step 4; no link depends on them."""

FAMILY_TRIES = 16
"""Sets of a larger group that a set is compared with in step 3. No link depends on them either."""

SPARE_PERCENT = 5
"""Elements among the rare ones beyond those that would do for one common element."""

MOST_TOGETHER = 1024
"""Sets with one smallest shingle that are compared in one block in step 2."""

MOST_BROADCAST = 1_000_000
"""Pairs of two numbers that are sent to all tasks at most: 16 MB."""

LOWER = np.arange(256)
LOWER[0x41:0x5B] += 0x20
BYTE_HASH = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)[LOWER]
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its runs of ``words`` words."""
    for _, _, data, offsets in text_blocks(column):
        inside = ~IS_SPACE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] |= inside[edges]
        start = np.flatnonzero(begins)
        at = np.cumsum(begins) - 1
        place = (np.arange(len(data)) - start[at] if len(start) else np.zeros(0, int))[inside]
        powers = np.cumprod(np.append(np.uint64(1), np.full(place.max(initial=0), FACTOR)))
        first = np.flatnonzero(begins[inside])
        word = _mixed(np.add.reduceat(BYTE_HASH[data[inside]] * powers[place], first)) if len(start) else np.zeros(0, np.uint64)
        counts = np.searchsorted(start, offsets)
        run = np.zeros(max(len(word) - words + 1, 0), np.uint64)
        for i in range(words):
            run = run * FACTOR + word[i:i + len(run)]
        run = _mixed(run)
        for a, b in zip(counts[:-1], counts[1:], strict=True):
            if b - a >= words:
                yield np.unique(run[a:b - words + 1])
            else:
                short = np.uint64(b - a)
                for w in word[a:b]:
                    short = _mixed(np.array([short]) * FACTOR + w)[0]
                yield np.array([short] if b > a else [], np.uint64)


def shingle_counts(documents: DataFrame, words: int) -> np.ndarray:
    """How many shingles fall on each counter: a table of fixed size for any input."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for elements in shingle_sets(batch.column("text"), words):
                np.add.at(total, elements >> np.uint64(64 - COUNTER_BITS), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": used, "n": total[used]})

    table = documents.select("text").mapInArrow(tidy(count), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    total[table["counter"].to_numpy()] = table["n"].to_numpy()
    return total


def describe_sets(documents: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per document the number of shingles ``n``, the set's hash ``same`` and its smallest element
    ``least``. The first document of each set in a task also has the set's ``bits`` and its
    ``rare`` shingles, cut to 48 bits, some of which any similar set shares; see :func:`likely_sets`."""
    rank = np.minimum(np.argsort(np.argsort(counts, kind="stable")) >> max(COUNTER_BITS - 16, 0), 0xFFFF).astype(np.uint64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            n, same, least, bits, rare = [], [], [], [], []
            for i, elements in enumerate(shingle_sets(batch.column("text"), words)):
                n.append(len(elements))
                same.append(set_hash(elements) if len(elements) else i)
                least.append(elements[0].view(np.int64) if len(elements) else i)
                new = len(elements) > 0 and same[-1] not in seen
                bits.append(signature(elements).tobytes() if new else None)
                rare.append(None)
                if new:
                    order = rank[elements >> np.uint64(64 - COUNTER_BITS)] << np.uint64(48) | elements >> np.uint64(16)
                    count = len(elements) + percent * len(elements) // -100 + SPARE_PERCENT * len(elements) // 100 + 1
                    rare[-1] = (elements[np.argpartition(order, count - 1)[:count]] >> np.uint64(16)).view(np.int64)
                    seen.add(same[-1])
            if len(seen) > MOST_BROADCAST:
                seen.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (n, same, least)],
                 pa.array(bits, pa.binary()), pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "n", "same", "least", "bits", "rare"])

    return documents.select("doc_id", "text").mapInArrow(tidy(add), "doc_id long, n long, same long, least long, bits binary, rare array<long>")


def set_hash(elements: np.ndarray) -> int:
    """One 64-bit hash of a whole set, the same in any order."""
    return int(_mixed(_mixed(elements * FACTOR).sum(keepdims=True)).view(np.int64)[0])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def with_texts(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``chosen`` with the text of the document ``_id``. Up to ``MOST_BROADCAST`` rows go to
    all tasks, so that other texts stay where they are; more are joined by a shuffle."""
    chosen = F.broadcast(chosen) if chosen.count() <= MOST_BROADCAST else chosen
    return documents.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")))


def near_copies(sets: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Step 2: pairs ``a``, ``b`` of a set and the leader that it is similar to, among sets with one
    smallest shingle. Only texts of such sets move. Many sets with one are dealt to blocks."""
    first = sets.where("bits IS NOT NULL").groupBy("least", "same").agg(F.min("doc_id").alias("_id"))
    crowds = first.groupBy("least").agg(F.count("*").alias("crowd")).where("crowd > 1")
    chosen = first.join(crowds, "least").select(
        "_id", "least", "same", F.pmod("same", F.ceil(F.col("crowd") / MOST_TOGETHER)).alias("block")).checkpoint()

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "least", MOST_TOGETHER):
            least, same = table["least"].to_numpy(), table["same"].to_numpy()
            leaders: list[tuple[int, np.ndarray]] = []
            known: list[np.ndarray] = []
            found: list[tuple[int, int]] = []
            for row, elements in enumerate(shingle_sets(table["text"].combine_chunks(), words)):
                if row and least[row] != least[row - 1]:
                    leaders, known = [], []
                # Another document may have the same id; its set has another hash.
                if set_hash(elements) != same[row]:
                    continue
                mark, link = signature(elements), None
                if leaders:
                    size = np.array([len(x) for _, x in leaders])
                    missing = np.bitwise_count(mark & ~np.array(known)).sum(axis=1, dtype=np.int64)
                    near = np.flatnonzero((100 + percent) * (len(elements) - missing) >= percent * (len(elements) + size))
                    link = next((i for i in near[np.argsort(missing[near])] if similar(elements, leaders[i][1], percent)), None)
                if link is None:
                    leaders.append((same[row], elements))
                    known.append(mark)
                else:
                    found.append((same[row], leaders[link][0]))
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return (with_texts(documents, chosen).select("least", "block", "same", "text").repartition("least", "block")
            .sortWithinPartitions("least", "block", "same").mapInArrow(tidy(group), "a long, b long").where("a != b"))


def between_groups(rows: DataFrame) -> DataFrame:
    """The rows of ``shingle``, ``same`` and ``leader`` whose shingle sets of several leaders have, each once."""
    group = Window.partitionBy("shingle")
    return (rows.withColumn("low", F.min("leader").over(group)).withColumn("high", F.max("leader").over(group))
            .where("low != high").select("shingle", "same", "leader").distinct())


def likely_sets(shared: DataFrame, own: DataFrame, percent: int) -> DataFrame:
    """The rows of ``shared`` whose sets can be similar to a set of another group.

    Let ``spare`` be the rare elements that a set has beyond those needed to share one. The rare
    elements are the first in one order of all. So two similar sets share all their common elements up
    to the point where the first of their rare lists ends, and these are more than the ``spare`` of one of
    the two. The smaller set has at least ``percent`` of the larger one's elements. Documents that share only a
    passage or a licence are left out here."""
    least = F.floor(F.floor(F.col("n") * percent / 100) * SPARE_PERCENT / 100) + 1
    sizes = own.select("same", "n").distinct()
    met = F.count("*").over(Window.partitionBy("same"))
    return between_groups(shared.join(sizes, "same").withColumn("met", met).where(F.col("met") >= least))


def with_largest_group(shared: DataFrame) -> DataFrame:
    """``shared`` with ``top``: the ``leader`` that has most sets at the row's shingle, and one of these
    sets as ``other``. Rows that :func:`between_groups` has just brought together do not move again."""
    group = Window.partitionBy("shingle", "leader")
    top = F.max_by(F.struct("leader", "other"), F.struct("n", "leader")).over(Window.partitionBy("shingle"))
    return (shared.withColumn("n", F.count("*").over(group))
            .withColumn("other", F.min_by("same", F.xxhash64("shingle", "same")).over(group))
            .withColumn("top", top).drop("n", "other"))


def family_pairs(shared: DataFrame) -> DataFrame:
    """For each set ``a`` up to ``FAMILY_TRIES`` sets ``b`` of the group that it shares most shingles
    with, among the groups that have most sets at one of its shingles; see :func:`with_largest_group`."""
    met = (shared.where("leader != top.leader").groupBy("same", "top.leader")
           .agg(F.count("*").alias("n"), F.slice(F.sort_array(F.collect_set("top.other")), 1, FAMILY_TRIES).alias("others")))
    return (met.groupBy("same").agg(F.max_by("others", F.struct("n", "leader")).alias("others"))
            .select(F.col("same").alias("a"), F.explode("others").alias("b")))


def one_for_equal_groups(shared: DataFrame) -> DataFrame:
    """``shared`` with one shingle for all that the same sets have, such as those of a quoted passage.

    Shingles are renamed to a hash of their sets. Should two names be equal by chance, their sets meet
    in one group, so no pair is lost."""
    members = F.sum(F.xxhash64("same").cast("decimal(38,0)")).over(Window.partitionBy("shingle"))
    return shared.select(F.xxhash64(members).alias("shingle"), "same", "leader").distinct()


def tree_pairs(shared: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets of different leaders that share a rare shingle and may be similar."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "shingle", 1 << 30):
            shingle, same, leader, n = (table[c].to_numpy() for c in ("shingle", "same", "leader", "n"))
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(n), -1)
            a, b = possible_pairs(shingle, n, bits, leader, percent)
            ends = np.unique(np.sort(np.stack([same[a], same[b]], axis=1), axis=1), axis=0)
            yield pa.RecordBatch.from_pydict({"a": ends[:, 0], "b": ends[:, 1]})

    return (shared.join(marks, "same").repartition("shingle").sortWithinPartitions("shingle", "n", "leader")
            .select("shingle", "same", "leader", "n", "bits").mapInArrow(tidy(pairs), "a long, b long").where("a != b").distinct())


def possible_only(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be similar by the bitmaps and sizes of their sets."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, bits = ([batch.column(f"{c}_{x}") for x in "ab"] for c in ("n", "bits"))
            # Each pair is a group of two leaves.
            group, label = np.repeat(np.arange(len(batch)), 2), np.arange(2 * len(batch))
            sizes = np.stack([x.to_numpy() for x in n], axis=1).ravel()
            marks = np.frombuffer(b"".join(x for pair in zip(*map(pa.Array.to_pylist, bits), strict=True) for x in pair), np.uint64)
            found, _ = possible_pairs(group, sizes, marks.reshape(len(label), -1), label, percent)
            yield batch.select(["a", "b"]).take(pa.array(np.unique(group[found])))

    left, right = (marks.select(F.col("same").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(tidy(check), "a long, b long")


def set_elements(pairs: DataFrame, sets: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """The shingle hashes of the sets in ``pairs``."""
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Another document may have the same id; its set has another hash.
            found = [(same, x.view(np.int64)) for same, x in zip(
                batch.column("same").to_pylist(), shingle_sets(batch.column("text"), words), strict=True) if set_hash(x) == same]
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in found], pa.int64()),
                                              pa.array([x for _, x in found], pa.list_(pa.int64()))], ["same", "elements"])

    wanted = pairs.select(F.col("a").alias("same")).union(pairs.select("b")).distinct()
    chosen = sets.join(wanted, "same", "left_semi").groupBy("same").agg(F.min("doc_id").alias("_id")).checkpoint()
    return (with_texts(documents, chosen).select("same", "text")
            .mapInArrow(tidy(elements), "same long, elements array<long>").dropDuplicates(["same"]))


def similar_pairs(pairs: DataFrame, sets: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar, compared exactly.

    Most are not, and 16 bits of each element show it: elements that differ in them are different. Only
    the other pairs meet with whole elements."""
    pairs = pairs.checkpoint()
    elements = set_elements(pairs, sets, documents, words)
    brief = F.transform("elements", lambda x: (x.bitwiseAND(0xFFFF) - 0x8000).cast("short"))

    def alike(pairs: DataFrame, parts: Column, common: Column) -> DataFrame:
        left, right = (elements.select(F.col("same").alias(x), parts.alias(f"of_{x}")) for x in "ab")
        return (pairs.join(left, "a").join(right, "b")
                .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))

    possible = alike(pairs, brief, F.size("of_a") - F.size(F.array_except("of_a", "of_b")))
    return alike(possible, F.col("elements"), F.size(F.array_intersect("of_a", "of_b")))


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links between
    documents whose sets of ``words``-grams have a Jaccard similarity of ``percent`` or more."""
    folder = run_dir(documents.sparkSession, "shingle-sets")
    describe_sets(documents, words, percent, shingle_counts(documents, words)).write.parquet(folder, compression="zstd")
    sets = documents.sparkSession.read.parquet(folder)
    near = near_copies(sets, documents, words, percent).checkpoint()
    leaders = near.select(F.col("a").alias("same"), F.col("b").alias("leader")).dropDuplicates(["same"])
    leaders = F.broadcast(leaders) if near.count() <= MOST_BROADCAST else leaders
    own = sets.where("bits IS NOT NULL")
    shared = between_groups(own.select("same", "rare").join(leaders, "same", "left").select(
        "same", F.coalesce("leader", "same").alias("leader"), F.explode("rare").alias("shingle"))).checkpoint()
    shared = with_largest_group(likely_sets(shared, own, percent)).checkpoint()
    marks = (own.select("same", "n", "bits").join(shared.select("same").distinct(), "same", "left_semi")
             .dropDuplicates(["same"]).checkpoint())
    for _ in range(FAMILY_ROUNDS):
        stars = possible_only(family_pairs(shared), marks, percent)
        near = near.union(similar_pairs(stars, sets, documents, words, percent)).checkpoint()
        groups = connected_components(near).select(F.col("id").alias("same"), "component_id")
        groups = F.broadcast(groups) if near.count() <= MOST_BROADCAST else groups
        shared = with_largest_group(between_groups(shared.join(groups, "same", "left").select(
            "shingle", "same", F.coalesce("component_id", "leader").alias("leader"))))
    pairs = tree_pairs(one_for_equal_groups(shared), marks, percent)
    components = connected_components(near.union(similar_pairs(pairs, sets, documents, words, percent)))
    placed = (sets.select("doc_id", "n", "same").join(components, F.col("same") == F.col("id"), "left")
              .select("doc_id", "n", F.when(F.col("n") > 0, F.coalesce("component_id", "same")).alias("component")))
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with at least 85% of their four-word shingles in common."""
    shared_dir(spark)
    return similar_documents(read_table(spark, source_dir, "documents"), words=4, percent=85)

"""Resampling, hard negatives and benchmark passages against plain Python over small rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, corpus
from tillroll.llm import decontamination, hard_negatives, importance_resampling
from tillroll.session import shared_dir

# Invented questions, some of them taken from the invented corpus.
ITEMS = ([(i, t) for i, (_, t, *_) in enumerate(corpus()[:12])]
         + [(20, None), (21, ""), (22, "!?"), (23, "Word"), (23, "Word"), (24, "日本語"), (None, "a b"), (25, "x " * 40)])


@pytest.fixture(scope="module")
def documents(spark):
    shared_dir(spark)
    return spark.createDataFrame(corpus(), SCHEMA).withColumn("n_words", F.lit("clash"))


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string").withColumn("n", F.lit("clash"))


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def runs_of(words, longest=2):
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_resampling_equals_plain_python(documents, items):
    bucket = lambda run: zlib.crc32(run.encode()) % 10_000
    rows = corpus()
    s, t = (Counter(bucket(r) for text in texts for r in runs_of(plain_words(text)))
            for texts in ([r[1] for r in rows], [i[1] for i in ITEMS]))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    expected = []
    for doc_id, text, *_ in rows:
        runs = runs_of(plain_words(text))
        weight = sum(gain(bucket(r)) for r in runs) // max(1, len(runs))
        u = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected.append([doc_id, len(plain_words(text)), len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None])
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[:25 * len(able) // 100], 1):
        row[5] = rank
    got = importance_resampling.draw(importance_resampling.weigh(documents, items)).collect()
    by_all = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, got), key=by_all) == sorted(map(tuple, expected), key=by_all)


def test_resampling_without_rows_or_target(spark, documents, items):
    nothing = documents.limit(0)
    assert importance_resampling.draw(importance_resampling.weigh(nothing, items)).count() == 0
    assert importance_resampling.weigh(documents, items.limit(0)).count() == documents.count()


@pytest.mark.parametrize("part_words", [200_000, 150])
def test_benchmark_passages_equal_plain_python(documents, items, part_words):
    def expected(text):
        words, hit, found = plain_words(text), set(), set()
        for item, question in ITEMS:
            asked = plain_words(question)
            for start in range(max(1, len(asked) - 9)) if asked else ():
                window = asked[start:start + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= {*range(at, at + len(window))}
                        found.add("" if item is None else str(item))
        return len(words), sorted(hit), sorted(found)

    got = decontamination.found_items(documents, items, part_words=part_words).join(documents.distinct().select("doc_id", "text"), "doc_id").collect()
    assert len(got) == len(corpus()) and any(r.items for r in got) and any(not r.items for r in got)
    for row in got:
        hit = [i for r in row.word_runs for i in range(r.start, r.end)]
        assert (row.n_words, hit, row["items"]) == expected(row.text)
        inside = [w for p in row.passages for w in plain_words(row.text[p.start:p.end])]
        assert inside == [plain_words(row.text)[i] for i in hit]


def test_benchmark_passages_without_rows(documents, items):
    assert decontamination.found_items(documents.limit(0), items).count() == 0
    clean = decontamination.found_items(documents, items.limit(0)).collect()
    assert len(clean) == len(corpus()) and not any(r.items or r.word_runs for r in clean)


@pytest.mark.parametrize("scale", [1, 1000, 2**45])
def test_packed_products_are_exact(scale):
    rng = np.random.default_rng(3)
    a, r = (rng.integers(-scale, scale, (n, 24), endpoint=True) for n in (7, 11))
    exact = [[sum(x * y for x, y in zip(p, q, strict=True)) for q in r.tolist()] for p in a.tolist()]
    assert hard_negatives.packed_scores(a, r).tolist() == exact


def mined(rows):
    """Hard negatives row by row; ``rows`` are different (id, label, vector) tuples."""
    able = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda p, q: sum(x * y for x, y in zip(p[2], q[2], strict=False))
    out = []
    for a in able:
        if a[0] % 5:
            continue
        order = sorted((-score(a, r), r[0], r[1]) for r in able if r[0] != a[0])
        for p, positive, _ in [o for o in order if o[2] == a[1]][:5]:
            fitting = [o for o in order if o[2] != a[1] and 50 * -p <= 100 * -o[0] <= 95 * -p][:3]
            out += [(a[0], positive, rank, o[1], -p, -o[0]) for rank, o in enumerate(fitting, 1)]
    return sorted(out)


def test_hard_negatives_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "ROWS", 50)
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(4)), (rng.normal(size=8) + 0.4).astype(np.float32).tolist()) for i in range(220)]
    same = rows[3][2]
    rows += [(i, i % 3, same) for i in range(220, 290)]
    rows += [(300, None, same), (305, 1, None), (310, 1, [float("nan")] * 8), (315, 1, [None] * 8),
             (320, 1, [float("-inf")] * 8), (325, 1, [0.0] * 8), (330, 2, same[:5]), (335, 2, [])]
    table = spark.createDataFrame(rows + rows[:4], "vec_id long, label int, embedding array<float>").withColumn("row", F.lit("clash"))
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == mined(rows)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, corpus
from tillroll.llm import bpe, jaccard_join, language_id, mixing, repeated_text, simhash
from tillroll.llm.components import connected_components
from tillroll.llm.suffix_array import permuted_common_prefixes, suffix_array
from tillroll.session import shared_dir
from tillroll.sources.tables import read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def documents(spark):
    shared_dir(spark)
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    shared_dir(spark)
    return spark.createDataFrame([], SCHEMA)


def test_token_ids_equal_those_of_the_tokenizers_library(documents):
    library = Tokenizer.from_file(TOKENIZER)
    for row in bpe.round_trip(documents.select("doc_id", "text"), TOKENIZER).join(documents.distinct(), "doc_id").collect():
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_languages_of_held_out_documents(spark, sf001):
    judged = language_id.document_languages_job(spark, sf001).where("held_out").join(
        read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in judged) > 0.98 * len(judged) > 100


def test_texts_without_letters_have_no_language(documents, nothing):
    judged = documents.select("text", language_id.judge(language_id.fit(documents))(F.col("text")).alias("j")).collect()
    assert all((r.j.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in judged)
    assert all(0 <= r.j.score <= 1 for r in judged)
    assert language_id.fit(nothing) is None


def test_many_copies_of_one_text_do_not_hide_a_language(spark):
    """Invented sentences; one of the two languages is a single text with many copies."""
    rows = [("fr", "le chat de la voisine dort sous la table")] * 500 + [("en", f"the dog number {i} runs in the garden") for i in range(60)]
    for copies in range(5):  # whether a text is drawn depends on its hash
        named = [(lang, f"{text} {'la' * copies}") for lang, text in rows]
        model = language_id.fit(spark.createDataFrame(named, "lang string, text string"), per_language=20)
        assert model.languages == ["en", "fr"]


def test_codewords_differ_in_many_bits():
    code = language_id.codewords(30)
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= 10


def similar_by_brute_force(rows, words, percent):
    sets = []
    for i, text, *_ in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append((i, {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()))
    reach = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= percent * len(a | b):
                    reach[i] = reach[j] = min(reach[i], reach[j])
    return sorted((i, len(s), reach[i]) for i, s in sets)


@pytest.mark.parametrize("words,percent", [(4, 85), (2, 60)])
def test_similar_documents_equal_brute_force(documents, words, percent):
    got = sorted(tuple(r) for r in jaccard_join.similar_documents(documents, words, percent).collect())
    assert got == similar_by_brute_force(corpus(), words, percent)


def test_links_are_found_when_common_groups_are_cut(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MOST_TOGETHER", 2)
    got = sorted(tuple(r) for r in jaccard_join.similar_documents(documents, 4, 85).collect())
    assert got == similar_by_brute_force(corpus(), 4, 85)


def test_components_of_a_long_path(spark):
    path = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    assert {(r.id, r.component_id) for r in connected_components(path).collect()} == {(i, 0) for i in range(200)}


def test_suffix_arrays_and_prefixes_equal_sorting():
    rng = np.random.default_rng(0)
    for _ in range(100):
        text = np.append(np.tile(rng.integers(1, rng.integers(2, 5), rng.integers(1, 60)), 2), 0)
        data = text.astype(np.uint8).tobytes()
        order = suffix_array(text, len(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: data[i:])
        common = permuted_common_prefixes(text, order, 16)
        for a, b in zip(order[:-1], order[1:], strict=True):
            assert min(common[b], 16) == min(len(os.path.commonprefix([data[a:], data[b:]])), 16)


@pytest.mark.parametrize("most_units", [200_000, 2])
def test_repeats_equal_a_search_of_all_strings(documents, monkeypatch, most_units):
    monkeypatch.setattr(repeated_text, "MOST_UNITS", most_units)
    seen, expected = set(), {}
    for i, text, *_ in corpus()[:-2]:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"x" * 100
            seen.add(data[k:k + 100])
        expected[i] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    rows = repeated_text.cut_repeats(documents).collect()
    assert len(rows) == len(corpus())
    assert all(bytes(r.kept) == expected[r.doc_id] for r in rows)
    assert any(r.spans for r in rows)


def test_mix_reaches_targets_and_repeats_itself(documents):
    sized = documents.drop("size").withColumn("size", mixing.word_count())
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda a, p: a + p["words"]).alias("taken")
    result = lambda: mixing.mix(sized, block_words=32).select("doc_id", "source", "size", "source_size", "target", taken).collect()
    rows = result()
    assert sorted(rows, key=str) == sorted(result(), key=str) and len(rows) == len(corpus())
    assert all(r.taken <= 2 * r["size"] for r in rows)
    total = 0
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        total += own[0].target
    assert total == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_hypergeometric_quantiles(spark):
    draws = spark.range(2000).select(mixing.hypergeometric(F.lit(50), F.lit(20), F.lit(25), (F.col("id") + 0.5) / 2000).alias("n"))
    found = draws.agg(F.avg("n"), F.variance("n")).first()
    assert found[0] == pytest.approx(10, abs=0.05) and found[1] == pytest.approx(25 * 0.4 * 0.6 * 25 / 49, rel=0.05)


def test_mixed_documents_keep_their_columns(documents):
    given = documents.withColumn("size", F.lit("large")).withColumn("target", F.lit("t")).withColumn("pieces", F.lit(1))
    mixed = mixing.mixed_documents(given)
    assert mixed.columns == given.columns
    assert mixed.where("text IS NULL OR size <> 'large' OR target <> 't' OR pieces <> 1").count() == 0 < mixed.count()


def test_mixed_documents_come_in_the_order_they_are_dealt_in(spark):
    shared_dir(spark)
    rows = [(i, f"text {i} " + "word " * (i % 7), "ab"[i % 3 == 0]) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"block_words": 16, "levels": 2}
    sized = documents.select("doc_id", "source", mixing.word_count().alias("size"))
    place = {}
    for r in mixing.mix(sized, **options).collect():
        for p in r.pieces:
            place.setdefault((r.doc_id, p["pass"]), (p.shard, p.order_key))
    times = Counter(doc for doc, _ in place)
    got = [r.doc_id for r in mixing.mixed_documents(documents, **options).collect()]
    assert Counter(got) == times and len({shard for shard, _ in place.values()}) == 4
    once = [place[doc, 0] for doc in got if times[doc] == 1]
    assert once == sorted(once) and got != sorted(got)


def test_fingerprints_of_equal_and_similar_texts(spark, documents):
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    rows = simhash.fingerprints(texts, ["doc_id", "text"]).collect()
    assert len({tuple(r.fingerprint) for r in rows}) <= len({r.text for r in rows}) and len(rows) == texts.count()
    base = rows[0].fingerprint
    flip = lambda *bits: [x ^ sum(1 << b % 64 for b in bits if b // 64 == n) for n, x in enumerate(base)]
    near = [base, flip(0, 70, 130), flip(5, 6, 7, 8), flip(*range(0, 60, 5)), base]
    pairs = simhash.near_fingerprints(spark.createDataFrame([(f,) for f in near], "fingerprint array<long>"), 7).collect()
    assert sorted(p.bits for p in pairs) == [3, 4, 7]


def test_edited_texts_take_the_start_of_the_next_document(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in simhash.document_fingerprints_job(spark, str(tmp_path)).collect()}
    texts = [t or "" for _, t, *_ in corpus()[:-2]]
    for i in (0, 10, len(texts) - 1):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[(i + 1) % len(texts)][:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_empty_tables(nothing):
    assert jaccard_join.similar_documents(nothing).count() == 0
    assert repeated_text.cut_repeats(nothing).count() == 0
    assert mixing.mix(nothing.drop("size").withColumn("size", mixing.word_count())).count() == 0
    assert bpe.round_trip(nothing, TOKENIZER).count() == 0
    assert simhash.fingerprints(nothing, ["doc_id"]).count() == 0


def test_repeats_in_texts_longer_than_a_window(spark, monkeypatch):
    """Invented letters; passages repeat within a text, across windows and across texts."""
    monkeypatch.setattr(repeated_text, "WINDOW_BYTES", 700)
    rng = np.random.default_rng(4)
    passage = "".join(rng.choice(list("abcdefg "), 900))
    long = "".join(rng.choice(list("hijkl "), 2500))
    texts = {1: long[:1000] + passage + long[1000:], 2: "x" + passage + "y" + long[400:1600], 3: passage[:99], 4: passage[300:400]}
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in repeated_text.cut_repeats(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    # Document 1 has the last part of document 2 in two halves, before and after the passage.
    assert got == {1: [], 2: [(1, 901), (902, 2102)], 3: [], 4: [(0, 100)]}


def test_shingles_of_the_same_sets_become_one_group(spark):
    rows = [(s, x, x) for s, sets in {1: (7, 8), 2: (7, 8), 3: (7, 8, 9), 4: (8, 9), 5: (7, 8)}.items() for x in sets]
    groups = jaccard_join.one_for_equal_groups(spark.createDataFrame(rows, "shingle long, same long, leader long"))
    found = groups.groupBy("shingle").agg(F.sort_array(F.collect_list("same")).alias("sets")).collect()
    assert sorted(r.sets for r in found) == [[7, 8], [7, 8, 9], [8, 9]]

import os

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import SCHEMA, corpus
from tillroll.session import shared_dir

# Made-up documents without an id, with an id of their own, and with one that others have too.
TEXTS = [" ".join(f"{word}{i}" for i in range(30)) for word in ("ash", "birch", "cedar", "elm", "fir", "oak")]
IDS = [None, None, None, 7, 7, 8]


def documents(spark, lang=None):
    shared_dir(spark)
    rows = [(i, t, lang, "a", len(t), "") for i, t in zip(IDS, TEXTS, strict=True)]
    return spark.createDataFrame(rows + rows[:1] + rows[3:4], SCHEMA)


def test_different_texts_stay_whatever_their_ids(spark):
    kept = corpus_pipeline.keep_one_of_similar(spark, documents(spark), "").checkpoint()
    wanted = sorted(zip(map(str, IDS), TEXTS, strict=True))
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == wanted
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert sorted((str(r.doc_id), r.text) for r in cut.collect()) == wanted and cut.columns == kept.columns


def test_texts_do_not_move_when_near_copies_are_dropped(spark):
    shared_dir(spark)
    # Made-up texts; every fourth one is a near copy of the one before it.
    texts = [" ".join(f"{i - (i % 4 == 3)}-{k}" for k in range(60)) + " end" * (i % 4 == 3) for i in range(40)]
    rows = list(enumerate(texts))[::-1]
    docs = spark.createDataFrame([(i, t, None, "a", len(t), "") for i, t in rows], SCHEMA).coalesce(1)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    # A shuffle would deal or sort the rows anew and so change their order.
    assert [(r.doc_id, r.text) for r in kept.collect()] == [(i, t) for i, t in rows if i % 4 != 3]


def test_documents_stay_where_no_language_is_known(spark):
    docs = documents(spark)
    silent = spark.createDataFrame([(9, "12 + 3", None, "a", 6, ""), (10, None, None, "a", 0, "")], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(silent), "")
    assert sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)
    named = corpus_pipeline.keep_known_languages(spark, documents(spark, "en").union(silent), "")
    assert [r.lang for r in named.collect()] == ["en"] * docs.count()


def test_the_whole_pipeline(spark, tmp_path):
    shared_dir(spark)
    spark.createDataFrame(corpus(), SCHEMA).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i: text or "" for i, text, *_ in corpus()}
    assert len({r.doc_id for r in rows}) > 10
    # Cut passages may leave parts of words, so only characters are compared.
    assert all(set(library.decode(r.token_ids, skip_special_tokens=False)) <= {" ", *texts[r.doc_id]} for r in rows)

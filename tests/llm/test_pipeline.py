"""Stages of the corpus pipeline on documents without ids, with repeated ids or without languages."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "web", len(t)) for i, t in rows], SCHEMA)


def some(words):
    return " ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(words))


def test_different_texts_without_or_under_one_id_are_kept(spark):
    random.seed(2)
    a, b, c, d, e = (some(60) for _ in range(5))
    docs = documents(spark, [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, e), (3, e + " end"),
                             (None, e + " also")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (0, b), (1, c), (1, d), (2, e)])


def test_each_text_under_one_id_loses_its_own_personal_data(spark):
    # addresses made up for the test
    docs = documents(spark, [(None, "write to ann@corp.example"), (None, "or bob@corp.example now"),
                             (1, "mail eve@corp.example"), (1, "nothing here"), (1, "see also 10.1.2.3")])
    clean = corpus_pipeline.remove_personal_data(spark, docs, "").collect()
    assert sorted(r.text for r in clean) == ["mail <email>", "nothing here", "or <email> now", "see also <ip>",
                                             "write to <email>"]


def test_documents_are_kept_when_no_language_is_known(spark):
    docs = documents(spark, [(1, "plain words"), (2, "漢字"), (3, "123 ?!"), (4, "")])
    assert {r.doc_id for r in corpus_pipeline.drop_unidentified(spark, docs, "").collect()} == {1, 2}

"""Language and quality models: accuracy on texts they haven't seen, and odd rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.llm.language import identify_language, learn_profiles, run_document_languages
from cartwheel.llm.quality import learn_quality, run_document_quality, score_quality

ODD = [(1, None, "en", "x"), (2, "", None, "x"), (3, "12 — !", "en", "x"), (None, "the thing", "en", "x"), (3, "und die Straße " * 9000, "de", "x"), (3, "und die Straße " * 9000, "de", "x")]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id int, text string, lang string, score string")


def test_languages_of_unseen_documents(spark, sf_dir):
    truth = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    got = run_document_languages(spark, sf_dir).join(truth, "doc_id").where("held_out")
    right, every = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert every > 100 and right > 0.98


def test_odd_rows_have_a_language(odd):
    profiles = learn_profiles(odd)
    got = [(r["lang_pred"], 0 <= r["score"] <= 1) for r in identify_language(odd, profiles).collect()]
    assert got == [("und", True), ("und", True), ("und", True), ("en", True), ("de", True), ("de", True)]
    assert {r["lang_pred"] for r in identify_language(odd, learn_profiles(odd.limit(0))).collect()} == {"und"}


def ranked_grams(texts, size=400):
    """The most frequent n-grams of 1 to 3 characters, " " being a gap, by count and then code points."""
    counts = Counter()
    for text in texts:
        padded = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + " "
        counts.update(c for c in padded if c != " ")
        counts.update(padded[k : k + 2] for k in range(len(padded) - 1) if padded[k : k + 2] != "  ")
        counts.update(padded[k : k + 3] for k in range(len(padded) - 2) if padded[k + 1] != " ")
    code = lambda gram: sum((ord(c) if c != " " else 1) << 21 * k for k, c in enumerate(reversed(gram)))
    return [gram for gram, _ in sorted(counts.items(), key=lambda x: (-x[1], code(x[0])))[:size]]


def test_languages_equal_whole_distances(spark):
    known = [("en", "the cat and the dog sat on the mat"), ("de", "der Hund und die Katze auf der Straße"), ("fr", "le chat et le chien à la maison")]
    # In the last text the most frequent n-grams occur more than 65,535 times.
    texts = ["the house", "die Maus", "la maison, 2 fois", "und the et", "zz", "e d " * 70_000 + "le " * 80_000 + "the " * 66_000]
    profiles = {name: ranked_grams([text]) for name, text in known}
    want = []
    for text in texts:
        own = ranked_grams([text])
        away = {n: sum(abs(p.index(g) - k) if g in p else 400 for k, g in enumerate(own)) for n, p in profiles.items()}
        first, second = sorted(away.values())[:2]
        want.append((min(away, key=lambda n: (away[n], n)), pytest.approx(second / (first + second))))
    learned = learn_profiles(spark.createDataFrame([(k, *x) for k, x in enumerate(known)], "doc_id int, lang string, text string"))
    got = identify_language(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), learned).collect()
    assert [(r["lang_pred"], r["score"]) for r in got] == want
    assert identify_language(spark.createDataFrame([], "text string"), learned).collect() == []


def test_quality_of_unseen_documents(spark, sf_dir):
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    got = run_document_quality(spark, sf_dir).join(labels, "doc_id").where("held_out").toPandas()
    assert (got.predicted == got.quality).mean() > 0.9
    assert got.score[got.quality == 1].mean() > got.score[got.quality == 0].mean() + 0.4


def test_odd_rows_have_a_score(spark, odd):
    labels = spark.createDataFrame([(1, 0), (3, 1), (3, None), (None, 1)], "doc_id int, quality int")
    for known in (labels, labels.limit(0)):
        got = score_quality(odd, learn_quality(odd, known)).collect()
        assert len(got) == len(ODD) and all(0 <= r["score"] <= 1 for r in got)

"""Likelihood: the base score against plain counting, and the model on unseen texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import likelihood
from cartwheel.llm.likelihood import MixingModel, _ORDERS, _SLOTS, _odds, learn_mixer, run_text_likelihood, score_texts, train_mixer


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("common", [1_000_000, 40])
def test_base_score_equals_plain_counting(spark, sf_dir, common):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).where("doc_id < 120").select("doc_id", "text", F.lit("x").alias("score"))
    docs = docs.unionByName(spark.createDataFrame([(900, None, "x"), (900, "", "x"), (901, "unseen words", "x")], docs.schema))
    docs = docs.withColumn("learn", F.col("doc_id") % 3 > 0)
    rows = docs.collect()
    counts = Counter(t for r in rows if r["learn"] for t in tokens(r["text"]))
    every = counts.total()
    want = []
    for r in rows:
        own = tokens(r["text"])
        want.append((r["doc_id"], len(own), sum(counts[t] > 0 for t in own), every, pytest.approx(sum(math.log10((counts[t] + 1) / (every + len(counts) + 1)) for t in own))))
    got = score_texts(docs, "learn", keep=["doc_id"], common=common).collect()
    order = lambda rows: sorted(rows, key=lambda r: (r[0], r[1]))
    assert order(tuple(r)[:5] for r in got) == order(want)
    assert all(r["score"] < 0 for r in got)


def test_probabilities_of_words_add_up_to_less_than_one():
    counts = np.random.default_rng(0).integers(0, 9, (2, len(_ORDERS), _SLOTS)).astype(np.float32)
    model, _ = train_mixer(counts, pa.array("a few words to learn from".split()))
    assert isinstance(model, MixingModel) and (model.odds == _odds(counts)).all()
    data = np.array([b for k in range(256) for b in (k, *(x for j in range(256) for x in (k, j)))], np.uint8)
    ones = np.arange(256) * 513
    short = model.log10(data, ones, ones + 1)
    pairs = (ones[:, None] + 1 + 2 * np.arange(256)).ravel()
    spaces = ~np.isin(np.arange(256), [*range(9, 14), 32, *range(65, 91)])
    total = (10 ** short)[spaces].sum() + (10 ** model.log10(data, pairs, pairs + 2)).reshape(256, 256)[spaces][:, spaces].sum()
    assert 0 < total < 1


def test_weights_are_learned_from_every_part_of_the_words(spark):
    counts = np.random.default_rng(0).integers(0, 9, (2, len(_ORDERS), _SLOTS)).astype(np.float32)
    parts = [(["one", "two"], [3, 1]), (["три", "four"], [1, 50])]
    rows = [x for p in parts for x in zip(*p, strict=True)]
    got = learn_mixer(counts, spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "word string, n bigint"))
    (a, seen_a), (b, seen_b) = (train_mixer(counts, pa.array(w), np.array(n)) for w, n in parts)
    assert seen_a.sum() == 8 * 4 * 4 and seen_b.sum() == 8 * (7 + 5 * 50)
    both = (seen_a > 0) & (seen_b > 0)
    want = (seen_a[:, None] * a.weights + seen_b[:, None] * b.weights)[both] / (seen_a + seen_b)[both, None]
    assert both.any() and np.allclose(got.weights[both], want)


def test_model_beats_unigrams_on_unseen_documents(spark, sf_dir):
    got = run_text_likelihood(spark, sf_dir).where("held_out").toPandas()
    assert len(got) > 80 and got.score.sum() > got.base_score.sum() * 1.6
    text = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", F.octet_length("text").alias("n")).toPandas()
    joined = got.merge(text, on="doc_id")
    assert -joined.score.sum() / math.log10(2) / joined.n.sum() < 3.2  # bits per byte


def test_order_of_words_counts(spark):
    rows = [(k, "the cat sat on the mat", True) for k in range(5)] + [(8, "the cat sat on the mat", False), (9, "mat the on sat cat the", False)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, learn boolean")
    near, far = ({r["doc_id"]: r["score"] for r in score_texts(docs, "learn", common=common).collect()} for common in (1_000_000, 0))
    assert near == pytest.approx(far, abs=1e-4)
    # Pairs seen five times, and "the" before two words: 5 / 6 each, but 5 / 12 twice after "the".
    assert near[8] > near[9] + 5 and near[8] == pytest.approx(5 * math.log10(5 / 6) + 2 * math.log10(5 / 12), abs=0.3)


def test_texts_are_shuffled_once_and_pairs_of_words_never_as_rows(spark):
    docs = spark.createDataFrame([(1, "one two three", True), (2, "two three four", False)], "doc_id int, text string, learn boolean")
    scored = score_texts(docs, "learn")
    assert len(scored.collect()) == 2
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "explode" not in plan and "Join" not in plan and "ReusedExchange" in plan


@pytest.mark.parametrize("common", [1_000_000, 40])
def test_scores_do_not_depend_on_blocks_and_shards(spark, sf_dir, monkeypatch, common):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).where("doc_id < 60").selectExpr("doc_id", "text", "doc_id % 3 > 0 AS learn")
    whole = {r["doc_id"]: tuple(r) for r in score_texts(docs, "learn", keep=["doc_id"]).collect()}
    monkeypatch.setattr(likelihood, "_BLOCK_BYTES", 10_000)
    parts = {r["doc_id"]: tuple(r) for r in score_texts(docs, "learn", keep=["doc_id"], common=common).collect()}
    assert len(whole) > 50 and whole.keys() == parts.keys()
    assert all(parts[k] == pytest.approx(whole[k], rel=1e-4) for k in whole)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, learn boolean")
    assert score_texts(docs, "learn").collect() == []

"""Quality rules: statistics against plain counting, and rules on held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cartwheel.llm.rules import apply_rules, fit_rules, learn_rules, text_statistics


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    again = {k + j for k in range(len(words) - 7) for j in range(8) if runs[tuple(words[k : k + 8])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_statistics_equal_plain_counting():
    rng = random.Random(5)
    texts = [None, "", " \n ", *("".join(rng.choices(["a", "é#", " ", "\n", "b ", "|", "\t", "one two three\n", "x y z u v w s t\n"], k=rng.randint(0, 60))) for _ in range(500))]
    got = text_statistics(pa.array(texts))
    assert list(zip(*(x.tolist() for x in got[:5]), strict=True)) == [counted(t) for t in texts]


def test_rules_find_a_conjunction():
    rng = np.random.default_rng(1)
    table = {"n_words": rng.uniform(0, 100, 6000), "capital_share": rng.uniform(0, 1, 6000)}
    bad = (table["n_words"] > 70) & (table["capital_share"] > 0.6)
    rules = learn_rules(table, bad)
    caught = np.logical_or.reduce([np.logical_and.reduce([c.holds(table) for c in r]) for r in rules])
    assert (caught & bad).sum() > 0.9 * bad.sum() and (caught & ~bad).sum() <= 0.05 * caught.sum()
    assert learn_rules(table, np.zeros(6000, bool)) == []


def test_learned_rules_judge_unseen_texts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    rows = [(k, " ".join(word() + "$$" * (k % 5 == 0) for _ in range(60))) for k in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "same words here " * 40), (1002, "same words here " * 40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'x' AS kept")
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(200)], "doc_id int, quality int")
    got = apply_rules(docs, fit_rules(docs, labels)).collect()
    assert len(got) == len(rows)
    assert all(r["kept"] == (r["doc_id"] % 5 > 0) for r in got if r["doc_id"] < 400)
    assert all(r["base_failed"] and not r["kept"] for r in got if r["doc_id"] >= 1000)
    assert fit_rules(docs.limit(0), labels) == [] and apply_rules(docs.limit(0), []).collect() == []

"""Repeated passages against a comparison of all windows of all documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cartwheel.llm.fmindex import FMIndex
from cartwheel.llm.repeats import remove_repeated_passages


def test_index_finds_every_place():
    rng = np.random.default_rng(0)
    text = np.r_[rng.integers(0, 5, 400), 0]
    index = FMIndex(text, 7)
    first = np.array([k for k in range(390) for n in (1, 3, 7) if (text[k : k + n] > 0).all()])
    end = np.array([k + n for k in range(390) for n in (1, 3, 7) if (text[k : k + n] > 0).all()])
    for a, b, low, high in zip(first, end, *index.search(text, first, end), strict=True):
        places = [k for k in range(len(text) - (b - a) + 1) if (text[k : k + b - a] == text[a:b]).all()]
        assert high - low == len(places) == 1 or sorted(index.places[low:high]) == places


def expected(rows, size):
    least = {}
    for key, text in rows:
        words = (text or "").split()
        for k in range(len(words) - size + 1):
            if key is not None:
                w = tuple(words[k : k + size])
                least[w] = min(key, least.get(w, key))
    out = []
    for key, text in rows:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - size + 1) for j in range(size) if key is not None and least[tuple(words[k : k + size])] < key}
        left = " ".join(w for k, w in enumerate(words) if k not in gone) if gone else text
        out.append((key, left, len(words), len(gone)))
    return out


@pytest.mark.parametrize("hot", [5000, 3])
def test_passages_equal_brute_force(spark, hot):
    rng = random.Random(hot)
    say = lambda n: " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    shared = [say(rng.randint(5, 40)) for _ in range(12)]
    texts = [None, "", " ", *("  ".join(rng.choice([say(rng.randint(1, 12)), rng.choice(shared)]) for _ in range(rng.randint(1, 6))) for _ in range(120))]
    texts += [texts[9], texts[9].replace(" ", "\n"), "a " * 30, "a " * 40, "a b c d e f g h i j " * 3000]
    rows = [(None if k % 31 == 5 else rng.randint(0, 99), t) for k, t in enumerate(texts)] + [(7, texts[9])] * 3
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, n_words string")
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or "", r[3]))
    got = [tuple(r) for r in remove_repeated_passages(docs, size=10, hot=hot).collect()]
    assert order(got) == order(expected(rows, 10))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []

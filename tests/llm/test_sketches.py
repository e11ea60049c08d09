"""Near duplicates from sketches against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cartwheel.llm.sketches import group_near_duplicates, least_overlap, least_shared, near_sketches, overlaps, roots


def grouped(rows, size=5, percent=85):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets = [(key, shingles(text)) for key, text in rows]
    least = {key: key for key, _ in rows}
    find = lambda k: k if least[k] == k else find(least[k])
    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if a is not None and b is not None and x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                least[high] = low
    return [(key, len(s), find(key), key is None or find(key) == key) for key, s in sets]


@pytest.mark.parametrize("shard,kept", [(512, 64), (5, 64), (4, 16)])
def test_groups_equal_all_pairs(spark, shard, kept):
    rng = random.Random(shard + kept)
    say = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("XyZ") for _ in range(n)]
    texts = [None, "", " \t", "one", "One", "one two", "x y z", *(" ".join(say(rng.randint(3, 60))) for _ in range(25))]
    line = " the same line stands in many of them and takes up a good part of each short text"
    for _ in range(25):  # chains of copies, each changed a little more
        words = say(rng.randint(20, 300))
        for _ in range(rng.randint(1, 12)):
            words = [*words]
            words[rng.randrange(len(words))] = rng.choice("abc")
            texts.append(" ".join(words) + rng.choice(["", line]))
    texts += [texts[40]] * 4 + [texts[41].upper(), line, "word " * 50_000]
    keys = rng.sample(range(10_000), len(texts))
    rows = [(None if k % 50 == 20 else key, t) for k, (key, t) in enumerate(zip(keys, texts, strict=True))]
    rows += [(rows[30][0], texts[60]), rows[45], rows[45]]  # a key with two texts, repeated rows
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, component_id string")
    order = lambda rows: sorted(rows, key=lambda r: tuple(-1 if x is None else x for x in r))
    assert order(tuple(r) for r in group_near_duplicates(docs, shard=shard, kept=kept).collect()) == order(grouped(rows))


def test_no_linked_pair_is_ruled_out():
    rng, kept = np.random.default_rng(3), 64
    least = least_shared(2 * kept, 85)
    assert (np.diff(least) >= 0).all()
    for size in (1, 7, 20, 54, 55, 64, 65, 75, 76, 150, 2000):
        for _ in range(20):
            one = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            lost = int(0.15 * size)
            other = np.sort(rng.permutation(one)[lost:])
            strange = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            sets = [one, other, strange]
            sketches = [s[:kept] for s in sets]
            near = near_sketches(np.array([len(s) for s in sets]), sketches, kept, 85, least)
            assert near[0, 1] and near[1, 0] and not near[2].any()
            shared = len(np.intersect1d(*sketches[:2]))
            assert all(shared >= least_overlap(len(s), kept, 85, least) for s in sets[:2])


def test_overlaps_and_roots():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 40))).astype(np.uint64) for _ in range(30)]
    expected = [[len(np.intersect1d(a, b)) if i != j else None for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    got = overlaps(sets, width=7)
    assert all(got[i, j] == n for i, row in enumerate(expected) for j, n in enumerate(row) if n is not None)
    links = np.zeros((6, 6), bool)
    for a, b in [(5, 1), (1, 3), (2, 4)]:
        links[a, b] = links[b, a] = True
    assert roots(links).tolist() == [0, 1, 2, 1, 2, 1]


def test_empty_table(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []

"""Packing: places without holes or overlaps, close to the smallest number of sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from cartwheel.llm.packing import pack_documents, plan_packing, tokenized_pieces
from cartwheel.llm.tokens import load_tokenizer


def placed(counts, capacity):
    plan = plan_packing(counts, capacity)
    taken = []
    for length, runs in plan.runs.items():
        ends = [r[0] for r in runs[1:]] + [counts[length]]
        for (rank, base, copies, offset), end in zip(runs, ends, strict=True):
            taken += [(base + k // copies, offset + k % copies * length, length) for k in range(end - rank)]
    return plan, sorted(taken)


@pytest.mark.parametrize("seed", range(60))
def test_plans_have_no_holes_and_waste_little(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 30, 100])
    counts = {n: rng.choice([0, 1, 2, 3, 50]) for n in rng.sample(range(1, capacity + 1), rng.randint(1, 7))}
    counts = {k: v for k, v in counts.items() if v}
    plan, taken = placed(counts, capacity)
    assert len(taken) == sum(counts.values())
    filled = {}
    for sequence, offset, length in taken:
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + length
    assert len(filled) == plan.sequences and all(x <= capacity for x in filled.values())
    gaps = []  # never worse than best fit over single pieces in order of length
    for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fits = [g for g in gaps if g >= n]
        gaps.remove(min(fits)) if fits else None
        gaps.append((min(fits) if fits else capacity) - n)
    assert plan.sequences <= len(gaps) * 1.1 + 1


def test_documents_come_back_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n", "The cat, it's 1900.", "The cat, it's 1900.", "x" * 5000, "a b " * 700, "é́ ü" * 90]
    rows = [(k % 7, t, "old") for k, t in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, offset string")
    got = pack_documents(docs, path, capacity=256, end_id=0, keep=["doc_id"]).collect()
    tokenizer, want = load_tokenizer(path), []
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc_id, k, 256 * k, len(p), zlib.crc32(p)) for k in range(-(-len(ids) // 256)) for p in [ids[256 * k : 256 * k + 256]]]
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    filled = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert pack_documents(docs, path).collect() == []


def test_pieces_are_numbered_where_they_are_made(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(k, "one two " * (k % 3)) for k in range(40)], "doc_id int, text string").repartition(3)
    pieces = tokenized_pieces(docs, path, capacity=4, end_id=0)
    assert pieces._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    seen = {}
    for r in pieces.collect():
        seen.setdefault((r["_task"], r["length"]), []).append(r["_place"])
    assert len({task for task, _ in seen}) == 3 and all(own == list(range(len(own))) for own in seen.values())

"""Token counts equal those of the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from cartwheel.llm.tokens import PieceEncoder, count_in_chunks, count_tokens, load_tokenizer

PARTS = ["a", "B", "é", "the", "'s", "'", "’", ".", "…", " ", "  ", "\n", " ", " ", "1", "٣", "<|endoftext|>", "<|", "中", "́", "\t", "\x1c", "\x85", "don't", "😀", "'ll"]


def texts(n, length):
    rng = random.Random(n)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, length))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    own = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), slots=64)
    sample = [None, *texts(1500, 40)]
    begin, length, first = own.encode(pa.array(sample))
    for k, text in enumerate(sample):
        runs = slice(first[k], first[k + 1])
        assert own.ids(begin[runs], length[runs]).tolist() == own.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size,overlap", [(64, 4), (500, 32)])
def test_chunks_are_spliced_without_loss(size, overlap):
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in [*texts(12, 3000), "ab1" * 900, " " * 900, "x" * 900 + " end"]:
        assert count_in_chunks(tokenizer, text, size, overlap) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_rows_stay_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(1, None, 5), (1, "", 5), (None, "two words", 5), (2, "two words " * 700, 5), (2, "two words " * 700, 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens int")
    got = count_tokens(docs, path, limit=1024, huge=1000).collect()
    count = lambda t: len(load_tokenizer(path).encode(t or "", add_special_tokens=False).ids)
    assert [(r["doc_id"], r["text"], r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in got] == [(i, t, len(t or ""), count(t), count(t) > 1024) for i, t, _ in rows]
    assert count_tokens(docs.limit(0), path, limit=1).collect() == []

"""Aligned tokens against a plain comparison of whole texts, token by token."""

from __future__ import annotations

import glob
import hashlib
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cartwheel.llm.alignment import align_tokens

PARTS = ["a", "the", "The", "é", "ß ", " ", "  ", "\n", "\t", "1", "2024", "中", "中文 ", "😀", "𓀀", "\xa0", " ", "…", "'s", "don't", "<|endoftext|>", "</s>", "<0x41>", "ö", "́", "\x85 ", "﷽", "."]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def local_checkpoints(spark):
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def plainly(texts, files):
    """The same by whole texts: byte ranges from decoded tokens, and every pair of tokens compared."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip([*map(chr, visible), *map(chr, range(256, 324))], [*visible, *(k for k in range(256) if k not in visible)], strict=True))
    assert decoders.ByteLevel().decode(["Ġé"]) == " �"

    def ranges(pieces):
        at, found = 0, []
        for piece in pieces:
            found.append((at, at := at + len(piece)))
        return found

    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        x = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        p = [bytes(letters[c] for c in a.id_to_token(k)) for k in x]
        q = [bytes([k - b.piece_to_id("<0x00>")]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in y]
        if b"".join(p) != whole or b"".join(q) != whole:
            rows.append(([], [], [], ""))
            continue
        p, q = ranges(p), ranges(q)
        links = [(i, j) for i, (s, e) in zip(x, p, strict=True) for j, (t, f) in zip(y, q, strict=True) if s < f and t < e]
        cuts = [0, *sorted({e for _, e in p} & {e for _, e in q})]
        inside = lambda ids, spans, low, high: ",".join(str(k) for k, (s, e) in zip(ids, spans, strict=True) if low <= s and e <= high)
        groups = ";".join(f"{inside(x, p, low, high)}|{inside(y, q, low, high)}" for low, high in zip(cuts, cuts[1:], strict=False))
        rows.append((x, y, links, groups))
    counts = Counter(link for row in rows for link in row[2])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    return [
        (len(x), len(y), groups.count(";") + bool(groups), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), groups and hashlib.sha256(groups.encode()).hexdigest())
        for x, y, links, groups in rows
    ]


def test_equals_whole_texts(spark, files):
    rng = random.Random(5)
    texts = [None, "", " ", "one", " one", "a▁b and more", "x\0y", "word " * 3000, "9" * 5000, "the same text", "the same text"]
    texts += ["".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(400)]
    rows = [(None if k == 7 else k % 300, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_a string").repartition(3)
    got = sorted((tuple(r) for r in align_tokens(docs, *files).collect()), key=str)
    assert got == sorted(((key, *row) for (key, *_), row in zip(rows, plainly(texts, files), strict=True)), key=str)


def test_tasks_hold_few_blocks_at_once(spark, files):
    made = set(glob.glob(f"{local_checkpoints(spark)}/alignment-*"))
    docs = spark.range(0, 12, 1, 1).selectExpr("id AS doc_id", "repeat('one word ', 240000) AS text")  # a block each
    got = align_tokens(docs, *files)
    assert [r["n_links"] for r in got.collect()] == [got.first()["n_links"]] * 12
    (folder,) = set(glob.glob(f"{local_checkpoints(spark)}/alignment-*")) - made
    files_ = [pq.ParquetFile(f).metadata for f in glob.glob(f"{folder}/*.parquet")]
    rows = [m.row_group(k).num_rows for m in files_ for k in range(m.num_row_groups)]
    assert sum(rows) == 12 and max(rows) <= 4
    assert "FlatMapGroupsInArrow" in got._jdf.queryExecution().optimizedPlan().toString()


def test_empty_table(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), *files).collect() == []

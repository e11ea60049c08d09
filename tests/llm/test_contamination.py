"""Benchmark passages against a search of every window in every text."""

from __future__ import annotations

import random
import re

from cartwheel.llm.contamination import find_benchmark_passages


def expected(text, items, size):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = split(text), set(), set()
    for name, item in items:
        own = split(item)
        for k in range(max(len(own) - size, 0) + 1 if own else 0):
            window = own[k : k + size]
            for p in range(len(words) - len(window) + 1):
                if words[p : p + len(window)] == window:
                    hit |= set(range(p, p + len(window)))
                    names.add(name)
    return len(words), len(hit), sorted(names), bool(hit)


def test_passages_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "B", "the", "é", "x1", "Of", "in"])
    say = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(k, say(rng.choice([3, 4, 9]))) for k in range(20)] + [(30, None), (31, " ,"), (3, say(5)), (None, say(6))]
    texts = [None, "", "—", *(say(rng.randint(0, 60)) for _ in range(60)), "word " * 40_000 + items[0][1]]
    docs = spark.createDataFrame([(k // 2, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    named = [("" if k is None else str(k), t) for k, t in items]
    want = [expected(t, named, 4) for t in texts]
    for block_bytes in (1 << 24, 150):
        got = find_benchmark_passages(docs, benchmark, size=4, block_bytes=block_bytes).collect()
        assert [(r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got] == want
        assert [r["text"] for r in got] == texts
    longest = find_benchmark_passages(docs.where("text like 'word word%'"), benchmark, size=4).first()["matches"]
    assert (longest[0]["start"], longest[0]["length"]) == (40_000, len(items[0][1].replace("-", " ").split()))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, "one two")], "item_id int, text string")
    assert [r["contaminated"] for r in find_benchmark_passages(docs, benchmark).collect()] == [True]
    assert [r["n_hit"] for r in find_benchmark_passages(docs, benchmark.limit(0)).collect()] == [0]
    assert find_benchmark_passages(docs.limit(0), benchmark).collect() == []


def test_result_holds_no_block_of_the_benchmark(spark, capsys):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, passage), (1, passage), (2, None), (3, passage[4:] + " " + passage)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(str(k), passage) for k in range(20)], "item_id string, text string")
    found = find_benchmark_passages(docs, benchmark, block_bytes=100)
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1  # counts words; searches are done
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], len(r["items"])) for r in found.collect()) == [(1, 10, 10, 20), (1, 10, 10, 20), (2, 0, 0, 0), (3, 19, 10, 20)]


def test_documents_are_shuffled_only_to_meet_many_matches(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, passage), (1, passage), (2, None), (3, f"zero {passage}")], "doc_id int, text string")
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    few, many = (find_benchmark_passages(docs, benchmark, most=most) for most in (2, 1))
    broadcast = lambda found: "strategy=broadcast" in found._jdf.queryExecution().optimizedPlan().toString()
    assert broadcast(few) and not broadcast(many)
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))

"""Personal data: the plain search against regular expressions, and undone disguises.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from cartwheel.llm.personal import Undisguised, find_disguised, find_personal_data, find_plain, mask_personal_data

CARD = "4111 1111 1111 1111"


def test_plain_search_equals_whole_patterns():
    rng = random.Random(3)
    parts = ["a", ".", "-", "@", "@b.c", "1", "22", "255", "300", ".", " ", "+1", "(", ")", CARD, "é", "\n", "x.y@z-1.com", "10.0.0.1"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
        luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
        want += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
        assert find_plain(text) == want


@pytest.mark.parametrize(
    "hidden,kind",
    [
        ("jo.doe [at] example (dot) org", "email"),
        ("jo at example dot org", "email"),
        ("jо@exаmple.org", "email"),  # two Cyrillic letters
        ("jo＠example．org", "email"),
        ("plus four four two zero seven nine four six zero nine five eight", "phone"),
        ("four one one one 1111 1111 1111", "card"),
        ("10 dot 0 dot 0 dot 1", "ip"),
        ("١٠.٠.٠.١", "ip"),
        ("+1 555 three 23 4567", "phone"),
        ("plus 1 555 123 4567", "phone"),
        ("plus 44 20 7946 0958", "phone"),
        ("+๑ ๕๕๕ ๑๒๓ ๔๕๖๗", "phone"),  # Thai digits
        ("১০.০.০.১", "ip"),  # Bengali digits
        ("jo\xa0at\xa0example\xa0dot\xa0org", "email"),
        ("jo(\xa0at\xa0)example.org", "email"),
    ],
)
def test_disguises_are_undone_at_their_place(spark, hidden, kind):
    text = f"Élan: write {hidden}, or not"
    assert find_disguised(text, find_plain(text)) == [(kind, 12, 12 + len(hidden))]
    docs = spark.createDataFrame([(text,)], "text string")
    assert find_personal_data(docs).first()["spans"] == f"{kind}:12:{12 + len(hidden)}"
    assert mask_personal_data(docs).first()["text"] == f"Élan: write [{kind.upper()}], or not"


def test_letters_that_fold_to_ascii_are_no_spelled_digits():
    assert Undisguised("ſix fİve").text == "ſix fİve"


@pytest.mark.parametrize("whole,part", [("jane dot doe@example.org", "doe@example.org"), ("jаne@example.org", "ne@example.org")])  # the second with a Cyrillic letter
def test_find_that_is_partly_disguised_is_whole(spark, whole, part):
    text = f"Write {whole} now"
    docs = spark.createDataFrame([(text,)], "text string")
    got = find_personal_data(docs).first()
    assert got["spans"] == f"email:6:{6 + len(whole)},email:{text.index(part)}:{6 + len(whole)}" and got["n_email"] == 1
    assert mask_personal_data(docs).first()["text"] == "Write [EMAIL] now"


def test_clean_text_stays_clean():
    text = "Look at me. One dot at the end, at two or three; nine of ten. Meet at noon at [the] door. Привет at all"
    assert find_plain(text) == find_disguised(text, []) == []


def test_rows_stay_whole(spark):
    rows = [(1, None, "x"), (None, "", "x"), (2, "a@b.c 10.0.0.1 a [at] b.org", "x"), (2, "a@b.c 10.0.0.1 a [at] b.org", "x"), (3, "word " * 50_000 + "a@b.c", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    got = find_personal_data(docs).collect()
    assert [r["doc_id"] for r in got] == [1, None, 2, 2, 3]
    assert [r["spans"] for r in got] == ["", "", *["email:0:5,email:15:27,ip:6:14"] * 2, "email:250000:250005"]
    assert got[2]["base_sha256"] == hashlib.sha256(b"email:0:5,ip:6:14").hexdigest() and got[2]["n_email"] == 1
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r["text"] for r in masked.collect()][:3] == [None, "", "[EMAIL] [IP] [EMAIL]"]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_every_character_is_mapped_to_its_source():
    clear = Undisguised("а one [at]  b dot c plus 4 ٣")
    assert clear.text == "a 1@b.c +4 3"
    spans = [clear.source(k) for k in range(len(clear.text))]
    assert spans == [(0, 1), (1, 2), (2, 5), (5, 12), (12, 13), (13, 18), (18, 19), (19, 20), (20, 25), (25, 26), (26, 27), (27, 28)]


@pytest.mark.parametrize("unit", ["7", " ", "[ ", "7.", "0", "a@", "x at ", "plus ", "+1 (", "one ", "я", "a@b.c ", "\n [at"])
def test_long_runs_take_linear_time(unit):
    text = "one " + unit * (1_000_000 // len(unit)) + " j [at] b.org"
    began = time.monotonic()
    found = find_disguised(text, find_plain(text))
    assert time.monotonic() - began < 20
    assert found[-1][0] != "email" or found[-1][2] == len(text)


def test_leading_zeros_of_any_number():
    text = "0" * 5000 + "1.2.3.4"
    assert find_plain(text) == [("ip", 0, len(text))]

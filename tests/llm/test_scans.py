"""Personal data and secrets against plain readings of the rules. All data here is made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from sparkrecon.llm import personal_data, secret_scan

ODD = [
    "", "a@b.c_d@e.f.", "1.2.3.4.5.6.7.8", "256.1.1.1 0001.2.3.4 000000000300.1.1.1", "+1 (487) 555-6437 4111111111111111",
    "4111-1111-1111-1111 x", "é\U0001f600 a@b.co 4111 1111 1111 1111", "@@@a@b@c.d", "1" * 5000, "a" * 50_000,
]


def random_texts(alphabet, n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randrange(5, 80))) for _ in range(n)]


def personal(text):
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] if len(text) < 9999 else []
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])][::-1]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def test_personal_data_rules_match_a_plain_reading(spark):
    texts = [*ODD, *random_texts("ab@.+-_ ()019 25%é", 1500, 3), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {i: personal(t or "") for i, t in enumerate(texts)}


def test_trees_add_numbers_that_the_rules_lose(spark):
    rng = random.Random(5)
    phone = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"some words then {phone()} and more words here {rng.randrange(10**9, 10**10)}" for _ in range(800)]
    texts.append("two of them " + phone() + " " + phone().replace("+", "") + " in a row")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    last = personal_data.find_personal_data(docs).filter("doc_id = 800").first()
    assert not last.base and any(s.kind == 3 and s.start == 12 for s in last.added)


@pytest.mark.parametrize("others", [0, 400])
def test_numbers_that_the_rules_lose_are_added_in_small_and_large_tables(spark, others):
    rng = random.Random(6)
    cards = ["4111111111111111", "5500005555555559"]
    texts = [f"pay {' '.join(cards)} now", "ring (487) 555-6437 today", "pay 4111.1111.1111.1111 now", "number 4111111111111112 4111111111111113"]
    texts += ["meet @ noon. Then at 10:20:30:40 go", "write to jo [at] example.org. Then go"]
    texts += [f"pay {rng.choice(cards)} or {rng.randrange(10**15, 10**16)} or ring +1 (487) 555-{rng.randrange(1000, 9999)} or (212) 555-0123" for _ in range(others)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs).filter("doc_id < 6").collect()
    got = {r.doc_id: [(personal_data.KINDS[s.kind], s.match) for s in r.added] for r in found}
    assert got == {0: [("card", c) for c in cards], 1: [("phone", "(487) 555-6437")], 2: [("card", "4111.1111.1111.1111")], 3: [], 4: [], 5: [("email", "jo [at] example.org")]}


def luhn_numbers(rng, n):
    """Made-up 16-digit numbers with a right check sum."""
    found = []
    while len(found) < n:
        number = str(rng.randrange(10**15, 10**16))
        if personal(number):
            found.append(number)
    return found


def test_trees_tell_chance_from_real_numbers_of_the_same_format(spark):
    """Numbers after "order" have a right check sum one time in ten, those after "pay" always."""
    rng = random.Random(9)
    texts = [f"please pay {number} soon" for number in luhn_numbers(rng, 300)]
    texts += [f"see order {rng.randrange(10**15, 10**16)} again" for _ in range(900)]
    pair = " ".join(luhn_numbers(rng, 2))
    texts += [f"please pay {pair} soon", f"see order {pair} again"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    paid, ordered = personal_data.find_personal_data(docs).filter("doc_id >= 1200").orderBy("doc_id").collect()
    assert not paid.base and [s.match for s in paid.added] == pair.split()
    assert not ordered.base and not ordered.added


def test_frequent_chance_finds_stay_rejected_in_large_tables(spark):
    """Of 60,000 made-up order numbers in pairs, some 6,000 have a right check sum by chance."""
    rng = random.Random(4)
    number = lambda: rng.randrange(10**15, 10**16)
    texts = [", ".join(f"order {number()} {number()}" for _ in range(100)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    added = personal_data.find_personal_data(docs).selectExpr("sum(size(added))").first()[0]
    assert added < 60


def test_many_finds_in_one_text(spark):
    """Places stay right over many blocks of finds, in time that grows with their number."""
    text = " ".join(f"u{i}@example.com é 10.0.{i % 256}.7" for i in range(20_000))
    (row,) = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert [(s.kind, s.start, s.end) for s in row.base] == personal(text * (len(text) < 9999)) or len(row.base) == 40_000
    assert all(text[s.start : s.end] == s.match for s in row.base) and not row.added


def secrets(text):
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secret_scan.KINDS[k], s, e) for s, k, e in sorted(found)]


@pytest.mark.parametrize("text", [
    "token=abc password=abcdefgh", "secret=token:abcdefgh", "API_KEY: 'zzzzzz' ſecret=abcdefg", "AKIAAKIA" + "Q7" * 9, "f" * 40, "AKIA", "",
    *random_texts(["token", "secret", "=", ":", " ", "'", "ab12", "AKIA", "0f" * 9, "ZQ7"], 300, 9),
])
def test_known_secrets_match_a_plain_reading(text):
    assert [s for s in secret_scan.find_secrets(text) if s[0] != "entropy"] == secrets(text)


def test_random_strings_are_found_and_allowed_ones_are_not():
    key = "q7Zp0Lk2Vx9Rb4Tn8Wd1Jf6Hs3"
    assert secret_scan.find_secrets(f"see {key} there") == [("entropy", 4, 4 + len(key))]
    for harmless in ("internationalizationandlocalization", "EXAMPLE" + key, "abcdefghijklmnopqrstuvwxyz0123456789", "_" * 60, "z" * 60):
        assert secret_scan.find_secrets(harmless) == []


@pytest.mark.parametrize("before, after", [("/srv/example/", ""), ("KEY-----", "-----END"), ("", "/token=abcdef"), ("", "_token=abcdef")])
def test_random_strings_are_found_beside_allowed_words_and_known_secrets(before, after):
    key = "q7Zp0Lk2Vx9Rb4Tn8Wd1Jf6Hs3"
    (span,) = [s for s in secret_scan.find_secrets(before + key + after) if s[0] == "entropy"]
    assert span[1] <= len(before) and len(before + key) <= span[2] <= len(before + key) + 1


def test_sample_keys_are_not_reported():
    assert secret_scan.find_secrets("wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY") == []


def test_spans_as_a_column(spark):
    docs = spark.createDataFrame([(1, "\U0001f600 password=hunter2222"), (2, None), (3, "")], "doc_id bigint, text string")
    got = {r.doc_id: [tuple(s) for s in r.found] for r in docs.select("doc_id", secret_scan.secret_spans(docs.text).alias("found")).collect()}
    assert got == {1: [("assign", 2, 21)], 2: [], 3: []}

"""Personal data: patterns against plain regular expressions, the random field
on neighbours that patterns miss. All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

from biocatalog.llm import personal_data as pd
from tests.llm.rows import ODD, SCHEMA, sentence, table

PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (2 if i % 2 else 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text: str) -> list[str]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


def random_text(seed: int) -> str:
    rng = random.Random(seed)
    parts = ["a@b.c", "x.y+1@mail-2.example.org", "@", "@b.c", ".", "..", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "4539 1488 0343 6467", "4539148803436467", "+49 (30) 1234-5678", "+1", "12", "-", " ", "  ", "\n", "é", "word", "(", "0000255.1.1.1"]
    return "".join(rng.choice(parts) for _ in range(rng.randrange(30)))


def test_patterns_match_plain_regular_expressions():
    for seed in range(5000):
        text = random_text(seed)
        assert pd.listed(pd.pattern_spans(text)) == ",".join(plain_spans(text)), text


def test_long_odd_texts_take_linear_time():
    for text in ["a" * 2_000_000, "1" * 2_000_000, "@b.c " * 200_000, "+1 " + " " * 1_000_000, "1.1." * 300_000, "a@" * 500_000]:
        pd.added_spans([text], [pd.pattern_spans(text)], pd.unlearnt())


def card(rng: random.Random) -> str:
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + d for d in "0123456789" if luhn(body + d))


def corpus(spark, documents: int):
    rng = random.Random(7)
    texts = []
    for i in range(documents):
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        item = [phone, card(rng), f"{rng.choice('abc')}x.{i}@mail.example.com", f"10.{rng.randrange(255)}.3.{rng.randrange(255)}", str(rng.randrange(5000)), "x9"][i % 6]
        texts.append(f"{sentence(i, 5)} {item} {sentence(i + 1, 5)}")
    return table(spark, texts)


def test_random_field_separates_neighbours_that_patterns_miss(spark):
    field = pd.fit(pd.labelled_passages(corpus(spark, 600)))
    rng = random.Random(3)
    phone, number = "+1 (212) 555-0142", card(rng)
    texts = [f"call {phone} {number} now", "In 2024 we sold 300 of 12 kinds", None]
    got = {r.doc_id: r for r in pd.find_personal_data(table(spark, texts), field).collect()}
    assert (got[0].n_card, got[0].n_phone) == (0, 0)
    assert got[0].spans == f"card:{6 + len(phone)}:{6 + len(phone) + 16},phone:5:{5 + len(phone)}"
    assert got[1].spans == got[2].spans == ""


def test_random_field_finds_forms_without_a_pattern(spark):
    field = pd.fit(pd.labelled_passages(corpus(spark, 600)))
    secret = "".join(random.Random(11).choices("0123456789abcdef", k=40))  # made up, like all numbers here
    found = {
        "call (212) 555-0142 now": "phone:5:19",
        "or 030 5550 0142, ask": "phone:3:16",
        f'token = "{secret}"### end': "secret:9:49",
        "on 2024-05-17 12:30:45 we sold 1,250,300 of 978-3-16-148410-0": "",
        "order 123456789012 of page example.org/2024/05/17/a-page-with-a-very-long-name": "",
        f"{'x' * 150}9 is long": "",
    }
    texts = list(found)
    got = pd.added_spans(texts, [pd.pattern_spans(t) for t in texts], field)
    assert {t: pd.listed(spans) for t, spans in zip(texts, got)} == found


def test_long_words_are_judged_whole():
    assert pd.shapes("x" * 150 + "4539148803436467") != pd.shapes("x" * 150 + "4539")


def test_odd_and_empty_tables(spark):
    docs = table(spark, ODD)
    field = pd.fit(pd.labelled_passages(docs))
    got = pd.find_personal_data(docs, field).collect()
    assert len(got) == len(ODD) and {r.base_sha256 for r in got} == {hashlib.sha256(b"").hexdigest()}
    empty = spark.createDataFrame([], SCHEMA)
    assert pd.find_personal_data(empty, pd.fit(pd.labelled_passages(empty))).count() == 0

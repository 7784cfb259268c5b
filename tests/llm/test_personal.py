"""Personal data against plain regular expressions.  All names, numbers and addresses are made up."""

from __future__ import annotations

import random
import re

import pytest

from shoptide.llm.personal import KINDS, find_personal_data, find_spans

PIECES = ["1", "12", "255", "256", "0", "9", "4539 1488 0343 6467", ".", " ", "-", "@", "a", "B.", "é", "+", "+49 30 1234567", "(", ")",
          "%40", "[at]", "tel ", "IBAN ", "://", "x:y@z.de", "\n"]


def _checksum_holds(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value // 10 + value % 10
    return total % 10 == 0


def _plain(text):
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _checksum_holds(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *match.span()) for kind, (rule, holds) in enumerate(rules) for match in re.finditer(rule, text) if holds(match)]


def test_plain_spans_equal_regular_expressions():
    chance = random.Random(4)
    for _ in range(20_000):
        text = "".join(chance.choices(PIECES, k=chance.randint(0, 30)))
        assert [span[:3] for span in find_spans(text) if span[3]] == _plain(text), text


@pytest.mark.parametrize(("text", "kind", "found"), [
    ("to jürgen.müller@exämple.de, please", "email", "jürgen.müller@exämple.de"),
    ("jane [at] example [dot] com", "email", "jane [at] example [dot] com"),
    ("IBAN: DE89 3704 0044 0532 0130 00 OK", "account", "DE89 3704 0044 0532 0130 00"),
    ("SSN 123-45-6789.", "account", "123-45-6789"),
    ("Tel. (555) 123-4567", "phone", "(555) 123-4567"),
    ("ftp://bob:pw@host/x", "login", "bob:pw@host"),
    ("ipv6 2001:db8::1", "ip", "2001:db8::1"),
])
def test_cues_and_other_spellings_add_spans(text, kind, found):
    assert [(KINDS[k], text[start:end]) for k, start, end, plain in find_spans(text) if not plain] == [(kind, found)]


@pytest.mark.parametrize("text", [
    "IBAN: DE89 3704 0044 0532 0130 01", "SSN 000-45-6789", "stel 5551234567", "me@ home.Then", "accounts 123456789", "ip 12", "a@b", "@"])
def test_what_fails_validation_is_left_alone(text):
    assert find_spans(text) == []


def test_rows_without_text_have_no_spans(spark):
    rows = [(1, None, "a@b.c"), (2, "", ""), (3, "é a@b.c", ""), (3, "é a@b.c", ""), (None, "x " * 100_000 + "1.2.3.4", "")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, spans STRING")
    got = sorted(((row.doc_id or 0, [tuple(s) for s in row.spans]) for row in find_personal_data(docs).collect()), key=str)
    mail = [("email", 2, 7, True)]
    assert got == [(0, [("ip", 200_000, 200_007, True)]), (1, []), (2, []), (3, mail), (3, mail)]
    assert find_personal_data(docs.limit(0)).count() == 0

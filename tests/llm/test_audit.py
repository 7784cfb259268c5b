"""The filter audit against applying the filters in every order.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from shoptide.llm.audit import audit_filters, text_failures

SCHEMA = "part STRING, failed INT, good BOOLEAN"


def test_audit_equals_applying_each_order(spark):
    chance = random.Random(7)
    rows = [(chance.choice("xy"), chance.randint(0, 15), chance.choice([None, True, False])) for _ in range(300)] + [("z", 0, True)]
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(spark.createDataFrame(rows, SCHEMA), "KLMN", ("good",)).collect()}
    want, shapley = {}, Counter()
    for part in "xyz":
        mine = [row for row in rows if row[0] == part]
        for order in permutations("KLMN"):
            left = mine
            for step, letter in enumerate(order, start=1):
                fails = lambda row: row[1] >> "KLMN".index(letter) & 1
                removed = [row for row in left if fails(row)]
                left = [row for row in left if not fails(row)]
                shapley[part, letter] += len(removed)
                want[part, "".join(order), step] = (
                    len(left), len(removed), sum(map(fails, mine)) - len(removed),
                    sum(row[1] == 1 << "KLMN".index(letter) for row in mine), sum(bool(row[2]) for row in removed))
    assert got == {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_texts_fail_their_rules(spark):
    prose = " ".join(f"w{i}" for i in range(60))
    rows = [(5, prose), (2, prose), (2, prose), (None, prose), (7, None), (8, ""), (9, "same " * 60), (10, prose.upper()),
            (11, prose + " #"), (12, "\t" + prose.replace(" ", "\n "))]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id LONG, text STRING, words STRING")
    found = text_failures(docs)
    assert found.columns == ["doc_id", "words", "failed"]
    assert sorted((r.doc_id or 0, r.failed) for r in found.collect()) == [
        (0, 0), (2, 0), (2, 0), (5, 16), (7, 1), (8, 17), (9, 2), (10, 4), (11, 8), (12, 0)]


def test_empty_tables_and_too_many_filters(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_filters(empty, "AB").count() == 0
    with pytest.raises(ValueError):
        audit_filters(empty, "ABCDEFG")

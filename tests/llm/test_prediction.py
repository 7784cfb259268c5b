"""The byte model against a plain version on small rows.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from shoptide.llm.prediction import score, train

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id LONG, text STRING, words STRING, nodes STRING"


def _coded(text):
    words = WORD.findall(text or "")
    return re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(words)).encode() + b"\n"


def _step(count):
    return min(count, 4) + int(math.log2(max(count / 4, 1)))


class PlainModel:
    def __init__(self, texts):
        self.seen = [defaultdict(Counter) for _ in range(6)]
        for text in map(_coded, texts):
            padded = b"\n" * 5 + text
            for at in range(5, len(padded)):
                for order in range(6):
                    self.seen[order][padded[at - order:at]][padded[at]] += 1
        self.rates = [defaultdict(lambda: [0, 0]) for _ in range(6)]
        for order in (3, 4, 5):
            for context, counts in self.seen[order].items():
                for times in counts.values():
                    for _ in range(times):
                        total, kinds = sum(counts.values()) - 1, len(counts) - (times == 1)
                        if total:
                            rate = self.rates[order][self.kind(context, total, kinds)]
                            rate[0] += 1
                            rate[1] += times == 1

    @staticmethod
    def kind(context, total, kinds):
        letters = len(context) - 1 - max(context.rfind(b" "), context.rfind(b"\n"))
        return letters, _step(total), _step(kinds)

    def chance(self, context, byte):
        """Probability of byte after context."""
        if context is None:
            return 1 / 256
        order, shorter = len(context), context[1:] if context else None
        counts = self.seen[order].get(context)
        if not counts:
            return self.chance(shorter, byte)
        total, kinds = sum(counts.values()), len(counts)
        new = kinds / (total + kinds)
        if order > 2:
            events, found = self.rates[order].get(self.kind(context, total, kinds), (0, 0))
            new = (found + new) / (events + 1)
        if byte in counts:
            return (1 - new) * counts[byte] / total
        return new * self.chance(shorter, byte) / (1 - sum(self.chance(shorter, other) for other in counts))

    def score(self, text):
        padded = b"\n" * 5 + _coded(text)
        return sum(math.log10(self.chance(padded[at - 5:at], padded[at])) for at in range(5, len(padded)))


def _texts():
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdé", k=chance.randint(1, 7))) for _ in range(40)]
    return [" ".join(chance.choices(words, k=chance.randint(1, 40))) for _ in range(40)] + [None, "", " \n\t", "AB  ab\nAb ", "y" * 3000]


@pytest.mark.parametrize("limits", [{}, {"most_nodes": 20, "most_words": 3}, {"most_nodes": 0, "most_words": 0}])
def test_scores_equal_a_plain_version_wherever_nodes_are_looked_up(spark, limits):
    texts = _texts()
    trained = texts[:25] + texts[40:]
    rows = lambda chosen: spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(chosen)], SCHEMA)
    plain = PlainModel(trained)
    got = {r.doc_id: r.score for r in score(rows(texts), train(rows(trained), **limits)).collect()}
    assert got == {i: pytest.approx(plain.score(text), rel=1e-5) for i, text in enumerate(texts)}


def test_chances_of_all_bytes_add_up():
    plain = PlainModel(_texts())
    for context in (b"\n" * 5, b"ab ab", b"zzzzz", b"y" * 5):
        assert sum(plain.chance(context, byte) for byte in range(256)) == pytest.approx(1)


def test_repeated_rows_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    rows = spark.createDataFrame([(1, "a b", "", ""), (1, "a b", "", ""), (None, None, "", "")], SCHEMA)
    untrained = score(rows, train(none)).orderBy("n_tokens").collect()
    assert [(r.doc_id, r.n_tokens, r.n_known) for r in untrained] == [(None, 1, 0), (1, 3, 0), (1, 3, 0)]
    assert [r.score for r in untrained] == [pytest.approx(-math.log10(256) * n, rel=1e-5) for n in (1, 4, 4)]
    assert score(none, train(rows)).count() == 0

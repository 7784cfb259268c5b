"""Periodic runs against a search over every period.  All texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa

from shoptide.llm.periods import collapse_runs, word_runs
from shoptide.llm.queries import run_digests
from shoptide.llm.words import hash_words

SCHEMA = "doc_id LONG, text STRING, runs STRING, n_runs INT"


def _runs(words, least_length=1):
    """(start, length, period) of every run, by comparing all words for every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for place in range(len(words) - period + 1):
            if place + period < len(words) and words[place] == words[place + period]:
                start = place if start is None else start
            elif start is not None:
                length = place + period - start
                if length >= max(4 * period, least_length):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def _texts(count, seed):
    chance = random.Random(seed)
    for _ in range(count):
        words = chance.choices("abcdefghijklmnop"[:chance.choice([1, 2, 3, 16])], k=chance.randint(0, 400))
        for _ in range(chance.randint(0, 3)):
            root = chance.choices("abcz", k=chance.randint(1, 90))
            if chance.random() < 0.4:  # nearly periodic within a period
                root = root[:max(1, len(root) // 6)] * 6 + ["q"]
            place = chance.randint(0, len(words))
            words[place:place + 60] = (root * 8)[:chance.randint(1, 8 * len(root))]
        yield words


def _fibonacci(rounds):
    short, long = ["a"], ["a", "b"]
    for _ in range(rounds):
        short, long = long, long + short
    return long


def test_runs_equal_those_of_every_period():
    texts = [*_texts(250, seed=2), _fibonacci(11), ["a"] * 100, [], ["a"], ["x", "y"] * 700]
    words = hash_words(pa.array([" ".join(text) for text in texts]))
    runs, bounds = word_runs(words.hashes, words.bounds)
    for i, text in enumerate(texts):
        assert list(map(tuple, runs[bounds[i]:bounds[i + 1]].tolist())) == _runs(text), " ".join(text)


def test_collapsed_texts_keep_one_period(spark):
    texts = [None, "", " \n", "a  b\ta b a b a b c", "x x x x x", "x x x x x x", "no run\nhere"]
    docs = spark.createDataFrame([(i, text, "kept", 1) for i, text in enumerate([*texts, texts[3]])], SCHEMA)
    got = {row.doc_id: row for row in collapse_runs(docs.repartition(3)).collect()}
    assert [got[i].text for i in range(8)] == ["", "", "", "a b c", "x x x x x", "x", "no run here", "a b c"]
    assert [tuple(run) for run in got[3].runs] == [(0, 8, 2)] and [tuple(run) for run in got[5].runs] == [(0, 6, 1)]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_most_repeated_run_is_reported(spark):
    text = "a b a b a b a b a . c c c c c c . d d d d d d"
    docs = spark.createDataFrame([(1, text, None, 1), (2, "none", None, 1)], SCHEMA)
    rows = {row.doc_id: row for row in run_digests(docs).collect()}
    assert tuple(rows[1])[:6] == (1, 3, 10, 6, 1, 6000)
    assert tuple(rows[2])[:6] == (2, 0, None, None, None, None)

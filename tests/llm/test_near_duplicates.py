"""Near-duplicate groups against comparing all pairs, with short texts and large groups of copies.  All texts are made up."""

from __future__ import annotations

import random

from shoptide.llm import neardup
from shoptide.llm.neardup import group_near_duplicates


def _groups(texts, size, similarity):
    """The smallest linked index of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= round(100 * similarity) * (len(a) + len(sets[j]) - common):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(texts))]


def _check(spark, texts, size, similarity):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    found = {r.doc_id: r.component_id for r in group_near_duplicates(docs, size, similarity).collect()}
    want = _groups(texts, size, similarity)
    return sum(found[i] != want[i] for i in range(len(texts)))


def test_links_of_small_sets_are_kept(spark):
    chance = random.Random(11)
    texts = []
    for i in range(250):  # 6 and 7 shingles of three words: a similarity of 0.857
        words = [f"w{i}x{k}" for k in range(9)]
        texts += [" ".join(words), " ".join(words[:-1])]
    chance.shuffle(texts)
    assert _check(spark, texts, 3, 0.85) <= 2


def test_large_groups_of_edited_copies(spark):
    chance = random.Random(5)
    texts = []
    for group in range(3):
        original = [f"g{group}w{chance.randint(0, 5000)}" for _ in range(120)]
        for _ in range(150):  # alike to the original, seldom to each other
            copy = list(original)
            for _ in range(chance.randint(0, 5)):
                copy[chance.randrange(len(copy))] = f"e{chance.randint(0, 10**6)}"
            texts.append(" ".join(copy))
    texts += [" ".join(f"u{i}v{k}" for k in range(60)) for i in range(50)]
    assert _check(spark, texts, 3, 0.85) <= 2


def test_copies_that_are_not_alike_enough_make_few_pairs(spark, monkeypatch):
    chance = random.Random(7)
    original = [f"w{chance.randint(0, 5000)}" for _ in range(150)]
    texts = []
    for _ in range(150):  # about 0.7 alike to each other, so no pair is a link
        copy = list(original)
        for place in chance.sample(range(len(copy)), 5):
            copy[place] = f"e{chance.randint(0, 10**6)}"
        texts.append(" ".join(copy))
    compared, linked_groups = [], neardup.linked_groups

    def counted(members, near, confirm, sketches):
        def confirmed(pairs):
            compared.append(pairs.count())
            return confirm(pairs)

        return linked_groups(members, near, confirmed, sketches)

    monkeypatch.setattr(neardup, "linked_groups", counted)
    assert _check(spark, texts, 3, 0.85) == 0
    assert sum(compared) < 2 * len(texts)

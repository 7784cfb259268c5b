"""Mixing rows whose ids repeat or are missing.  All texts are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shoptide.llm import mixing


def test_repeated_and_unnamed_rows_are_documents_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_GROUP", 2)
    rows = [(1, "a b c d", "s"), (1, "a b c d", "s"), (None, "e f g", "s"), (None, "h i", "t"), (1, "j k l m n o", "t"), (2, None, "t")]
    docs = spark.createDataFrame([(*r, r[0], "x", r[2]) for r in rows], "doc_id LONG, text STRING, source STRING, row LONG, doc STRING, _spans STRING")
    sizes, taken = mixing.plan_mix(docs, block=2, shard_blocks=1)
    found = sizes.join(taken.groupBy("row").agg(F.sum("n_words").alias("taken")), "row", "left").collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((i, len((text or "").split())) for i, text, _ in rows)
    assert all((r.taken or 0) <= 2 * r["size"] for r in found)
    targets = {r.source_size: r.target for r in found}
    for size, target in targets.items():
        assert abs(sum(r.taken or 0 for r in found if r.source_size == size) - target) <= 1
    mixed = mixing.mix(docs, block=2, shard_blocks=1)
    assert mixed.columns == docs.columns
    words = Counter(word for r in mixed.collect() for word in r.text.split())
    assert sum(words.values()) == sum(r.taken or 0 for r in found)
    assert all(words[word] <= (4 if word in "abcd" else 2) for word in words)
    again = Counter(word for r in mixing.mix(docs.repartition(3), block=2, shard_blocks=1).collect() for word in r.text.split())
    assert again == words

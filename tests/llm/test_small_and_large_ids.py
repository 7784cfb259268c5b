"""Archives with very large page ids, and neighbours in tiny tables.  All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoptide.llm.neighbours import nearest_neighbours
from shoptide.llm.queries import archived_pages


def test_revisits_of_very_large_ids(spark, tmp_path):
    first = 2**60 + 1
    pages = [(first + i, f"http://a.example/{i}", "same" if i < 3 else None if i == 3 else f"p{i}") for i in range(6)]
    spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING").write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archived_pages(spark, str(tmp_path)).collect()}
    assert rows == {first: ("response", None, 4), first + 1: ("revisit", first, 4), first + 2: ("revisit", first, 4),
                    first + 3: ("response", None, 0), first + 4: ("response", None, 2), first + 5: ("response", None, 2)}


def test_two_opposite_vectors_find_each_other(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (100, [-1.0, -2.0])], "id LONG, vector ARRAY<FLOAT>")
    found = nearest_neighbours(vectors, F.col("id") % 100 == 0).collect()
    assert sorted((r["query"], r.rank, r.id) for r in found) == [(0, 1, 100), (100, 1, 0)]

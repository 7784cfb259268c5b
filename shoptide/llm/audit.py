"""Audit how filters interact: what each removes, repeats or spoils in every order they could run in.

States are the sets of filters already applied, and an edge applies one filter
more.  How many documents an edge removes depends on its state alone, so 5
filters have 80 edges for their 120 orders.  k! orders of the filters before
and (n - k - 1)! of those after lead over an edge; these counts weight its
removals for the Shapley sum, and an order's steps are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_FILTERS = 6


def text_failures(docs: DataFrame) -> DataFrame:
    """Add to docs (doc_id, text) the bit set failed: which of the five rules ABCDE each row fails.

    A: fewer than 50 words.  B: distinct words below 65 % of them.  C: capitals
    A to Z above 5 % of the characters.  D: markup signs.  E: the text of a
    smaller doc_id.  Rows that repeat a doc_id are one document to E, and rows
    without one never fail it.  A null text is empty.
    """
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    first = texts.groupBy(F.sha2("text", 256)).agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("is_first"))
    words = F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '')")
    rules = [F.size("words") < 50, 100 * F.size(F.array_distinct("words")) < 65 * F.size("words"),
             100 * F.char_length(F.regexp_replace("text", "[^A-Z]+", "")) > 5 * F.char_length("text"),
             F.col("text").rlike("[#$%&*|]")]
    own = sum(F.when(rule, 1 << place).otherwise(0) for place, rule in enumerate(rules))
    others = [name for name in docs.columns if name != "text"]
    judged = texts.withColumn("words", words).select(*others, own.alias("failed"))
    copied = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, "doc_id", "left").select(*others, (F.col("failed") + F.when(copied, 16).otherwise(0)).alias("failed"))


def _edges(letters: str) -> DataFrame:
    """A column of all edges: the filters before as a bit set, the one applied, and the orders that lead over it."""
    count = len(letters)
    edges = [F.struct(F.lit(before).alias("before"), F.lit(place).alias("filter"),
                      F.lit(factorial(before.bit_count()) * factorial(count - before.bit_count() - 1)).alias("orders"))
             for before in range(1 << count) for place in range(count) if not before >> place & 1]
    return F.explode(F.array(*edges)).alias("edge")


def audit_filters(found: DataFrame, letters: str, flags: tuple[str, ...] = ()) -> DataFrame:
    """Count per part, filter order and step what the filters do to the rows of found.

    found has part (text), failed (a bit set: bit i for the filter named
    letters[i]) and one boolean column per name in flags; rows count as often as
    they occur.  Every part gets a row for each step of each order, with kept,
    removed, redundant (failing the step's filter but removed before),
    unique_fails (failing no other filter), shapley (removals over all orders) and
    <flag>_lost (removed rows with that flag).  There is no row for an empty table.
    """
    if not 0 < len(letters) <= MOST_FILTERS:
        raise ValueError(f"from 1 to {MOST_FILTERS} filters can be compared in all orders")
    counts = found.groupBy("part", "failed").agg(
        F.count("*").alias("rows"), *(F.count_if(F.col(flag)).alias(flag) for flag in flags))
    bit = F.expr("shiftleft(1, edge.filter)")
    fails = F.col("failed").bitwiseAND(bit) != 0
    removed = fails & (F.col("failed").bitwiseAND(F.col("edge.before")) == 0)
    total = lambda when, what="rows": F.sum(F.when(when, F.col(what)).otherwise(0))
    lost = [f"{flag}_lost" for flag in flags]
    edges = counts.select("*", _edges(letters)).groupBy("part", "edge").agg(
        total(F.col("failed").bitwiseAND(F.col("edge.before").bitwiseOR(bit)) == 0).alias("kept"),
        total(removed).alias("removed"), total(fails & ~removed).alias("redundant"), total(F.col("failed") == bit).alias("unique_fails"),
        *(total(removed, flag).alias(name) for flag, name in zip(flags, lost, strict=True)))
    weighed = edges.withColumn("shapley", F.sum(F.col("removed") * F.col("edge.orders")).over(Window.partitionBy("part", "edge.filter")))
    steps = [("".join(order), step + 1, sum(1 << letters.index(f) for f in order[:step]), letters.index(order[step]))
             for order in permutations(letters) for step in range(len(letters))]
    steps = found.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    # as many steps as the orders have, however many rows are audited
    return weighed.select("part", "edge.before", "edge.filter", "kept", "removed", "redundant", "unique_fails", *lost, "shapley").join(
        F.broadcast(steps), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley")

"""Mixing sources to target weights, in blocks of words.

The words of each source form one stream, in an order fixed by a hash of the
document, and the stream is cut into blocks of equal length.  The mix is dealt
into shards: how many blocks a shard takes from each source is drawn at
random, the source's slots are mapped to block numbers by a pseudorandom
permutation that no task has to store, and the blocks are found by joining on
source and number.  Any run with the same seed makes the same mix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.sinks.stored import stored
from shoptide.llm.words import mixed

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096
# Counts are drawn for groups of so many shards first, then for the shards of each group.
SHARD_GROUP = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Share total times the words of all sources by weight, at most `most` times a source's own words.

    Sources take the weights in turn, in order of their names' code points,
    null last.  What a full source cannot take goes to the others by weight.
    The windows hold one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    # Filling sources in the order in which they become full leaves one rate for all that stay below their limit.
    full_at = F.col("source_size") * most / F.col("weight")
    before = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    rate = ((F.sum("source_size").over(every) * total - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most)
            / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sources.withColumn("weight", weight).withColumn("full_at", full_at).withColumn("rate", rate)
            .withColumn("rate", F.min(F.when(F.col("rate") <= F.col("full_at"), F.struct("full_at", "rate"))).over(every).getField("rate"))
            .select("source", "source_size", F.xxhash64("source").alias("source_key"),
                    F.least(F.col("weight") * F.coalesce("rate", F.lit(float("inf"))), F.col("source_size") * most).alias("target")))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index below size to another below size, one to one for each size and key (a Feistel network)."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2).astype(float) + 1)).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    half = half.astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    result = index.astype(np.uint64)
    todo = np.arange(len(result))
    while len(todo):
        left, right = result[todo] >> half[todo], result[todo] & mask[todo]
        for turn in range(4):
            left, right = right, left ^ (mixed(right * np.uint64(0x9E3779B97F4A7C15) + key[todo] + np.uint64(turn)) & mask[todo])
        result[todo] = (left << half[todo]) | right
        todo = todo[result[todo] >= size[todo]]
    return result


def _deal(rows: DataFrame, span: int, seed: int) -> DataFrame:
    """Split the n slots of each row, counted from first, at random over its shards, in runs of span shards."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch[batch["n"] > 0].iterrows():
                shards = np.arange(row["shard"], row["shard"] + row["shards"], span)
                sizes = np.minimum(span, row["shard"] + row["shards"] - shards)
                random = np.random.default_rng([seed, int(row["source_key"]) & 0xFFFFFFFFFFFFFFFF, int(row["shard"]), span])
                counts = random.multinomial(row["n"], sizes / row["shards"])
                used = np.flatnonzero(counts)
                yield pd.DataFrame({**row, "shard": shards[used], "shards": sizes[used],
                                    "first": row["first"] + (counts.cumsum() - counts)[used], "n": counts[used]})

    return rows.mapInPandas(deal, rows.schema)


def _slots(sources: DataFrame, block: int, shard_blocks: int, seed: int) -> DataFrame:
    """One row per block that the mix takes: source, shard, pass, block number and how many of its words."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("taken") / F.col("source_size"))).otherwise(0)
    blocks = F.ceil(F.col("source_size") / block)
    rest = F.col("taken") - F.col("passes") * F.col("source_size")
    counted = (sources.withColumn("taken", F.round("target").cast("long")).withColumn("passes", passes)
               .withColumn("rest", rest).withColumn("blocks", blocks)
               .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block))
               .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_blocks)))

    dealt = counted.select("source_key", "source_size", "blocks", "rest", "passes", F.lit(0).cast("long").alias("shard"), "shards",
                           F.lit(0).cast("long").alias("first"), F.col("slots").alias("n"))
    # A fixed number of partitions, since adaptive execution would put these few rows, which stand for many slots, into one.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for span in (SHARD_GROUP, 1):
        dealt = _deal(dealt, span, seed).repartition(tasks, "source_key", "shard")
    slots = dealt.withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))

    @F.pandas_udf("long")
    def block_number(place: pd.Series, full: pd.Series, key: pd.Series, turn: pd.Series) -> pd.Series:
        found = place.to_numpy().copy()
        moved = np.flatnonzero(found < full.to_numpy())
        keys = mixed(key.to_numpy()[moved].astype(np.uint64) + turn.to_numpy()[moved].astype(np.uint64) + np.uint64(seed))
        found[moved] = permuted(found[moved], full.to_numpy()[moved].astype(np.uint64), keys).astype(np.int64)
        return pd.Series(found)

    turn, place = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    # The source's last, shorter block keeps its place at the end of each pass, so that a slot's first word is place * block.
    return slots.select("source_key", "shard", turn.alias("turn"),
                        block_number(place, F.floor(F.col("source_size") / block), "source_key", turn).alias("block"),
                        F.when(turn < F.col("passes"), block).otherwise(F.least(F.lit(block), F.col("rest") - place * block)).alias("words"))


def plan_mix(docs: DataFrame, **options) -> tuple[DataFrame, DataFrame]:
    """Choose which words of docs (doc_id, text, source) the mix takes; options are those of plan_rows.

    Each row is a document of its own, also if its doc_id is null or repeats.
    Returns what plan_rows does, with rows numbered anew.
    """
    return plan_rows(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "source"), **options)


def plan_rows(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
             block: int = 256, shard_blocks: int = 4096, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Choose which words of docs (row, doc_id, text, source) the mix takes; row tells rows apart.

    Returns two tables.  The first has a row per document: row, doc_id, size (its
    words), source_size and target (words of its source, and how many the mix
    should take of them).  The second has a row per part taken: row, doc_id, shard,
    turn (pass over the source, from 0), start (words of the document before
    it) and n_words.  A null source is a source, and a null text has no words.
    """
    sizes = stored(docs.select("row", "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")).withColumn("bucket", F.pmod("place", F.lit(BUCKETS))))
    sources = stored(source_targets(sizes, weights, total, most))
    rows = sizes.withColumn("source_key", F.xxhash64("source"))
    ordered = Window.partitionBy("source_key", "bucket").orderBy("place", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("in_bucket"))
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("source_key", "bucket", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("bucket_start"))
    placed = (rows.where("size > 0").withColumn("within", F.coalesce(F.sum("size").over(ordered), F.lit(0)))
              .join(buckets, ["source_key", "bucket"]).withColumn("at", F.col("bucket_start") + F.col("within")))
    parts = placed.select("row", "doc_id", "source_key", "at", "size",
                          F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block))).alias("block"))
    begin = F.greatest("at", F.col("block") * block)
    end = F.least(F.col("at") + F.col("size"), F.col("block") * block + F.col("words"))
    taken = (parts.join(_slots(sources, block, shard_blocks, seed), ["source_key", "block"]).where(begin < end)
             .select("row", "doc_id", "shard", "turn", (begin - F.col("at")).alias("start"), (end - begin).alias("n_words")))
    named = sources.select(F.col("source_key"), "source_size", "target")
    return rows.join(named, "source_key").select("row", "doc_id", "size", "source_size", "target"), taken


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: the columns of docs, with each run of words taken from a document as a row.

    A document taken whole keeps its text unchanged; n_chars, if there, is the
    length of the new text.  Options are those of plan_rows.
    """
    schema = docs.schema
    # In a struct of their own, the columns of docs clash with no others.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")))
    _, taken = plan_rows(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), **options)
    spans = taken.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("turn", "start", "n_words"))).alias("spans"))
    word = re.compile(WORD)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, texts = [], []
            found = pa.RecordBatch.from_arrays(batch["doc"].flatten(), names=schema.names)
            for row, (text, spans) in enumerate(zip(found["text"].to_pylist(), batch["spans"].to_pylist(), strict=True)):
                runs: list[list[int]] = []
                for span in spans:
                    if runs and runs[-1][0] == span["turn"] and runs[-1][2] == span["start"]:
                        runs[-1][2] += span["n_words"]
                    else:
                        runs.append([span["turn"], span["start"], span["start"] + span["n_words"]])
                begins = [m.start() for m in word.finditer(text)]
                for _, first, last in runs:
                    chosen.append(row)
                    texts.append(text[begins[first] if first else 0:begins[last] if last < len(begins) else len(text)])
            rows = found.take(pa.array(chosen, pa.int64()))
            rows = rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, rows.schema.field("text").type))
            if "n_chars" in rows.schema.names:
                rows = rows.set_column(rows.schema.get_field_index("n_chars"), "n_chars", pa.array(map(len, texts), rows.schema.field("n_chars").type))
            yield rows

    return rows.join(spans, "row").select("doc", "spans").mapInArrow(cut, schema)

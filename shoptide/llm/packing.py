"""Packing: concatenate all token streams and cut them into fixed windows.

Tokens are written once, partition by partition, each row with the number of
tokens before it in its partition.  One row per partition then carries the
partition's total, and a running sum over those gives each document its place
in the concatenation.  No token is shuffled or sorted to find the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.sinks.stored import stored
from shoptide.llm.tokens import word_encoder

ROWS = 256


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Tokens of each text and an end token: doc_id, part, before, n_tokens, ids (little-endian, 32 bits each)."""
    schema = "doc_id long, part int, before long, n_tokens long, ids binary"
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        before = 0
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                ids = [encoder.encode(text or "") + end for text in rows["text"].to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["part"], pa.array(before + sizes.cumsum() - sizes), pa.array(sizes),
                     pa.array(ids, pa.binary())], names=["doc_id", "part", "before", "n_tokens", "ids"])
                before += int(sizes.sum())

    return docs.select(F.col("doc_id").cast("long"), F.spark_partition_id().alias("part"), F.col("text").cast("string")).mapInArrow(encode, schema)


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the concatenated tokens of docs (doc_id, text) into sequences of length tokens.

    Returns one row per piece of a document: doc_id, start (tokens of the
    document before the piece), sequence_id, offset (place in the sequence),
    n_tokens, doc_tokens, boundary and ids.  Every sequence is full but the
    last.  boundary marks pieces whose sequence also reaches into another
    partition; all other sequences are complete within one file.  Null texts
    hold only the end token; other columns are ignored; repeated rows are
    packed repeatedly; no rows give no pieces.
    """
    tokens = stored(tokenize(docs, tokenizer, end_id))
    # one row per partition of the tokenizing job, so both the window and the broadcast are small
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("part_start", F.coalesce(F.sum("part_tokens").over(order), F.lit(0)))
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("at", F.col("part_start") + F.col("before"))
    last = F.col("at") + F.col("n_tokens") - 1
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("at") / length), F.floor(last / length))))
    begin = F.greatest("at", F.col("sequence_id") * length)
    end = F.least(F.col("at") + F.col("n_tokens"), (F.col("sequence_id") + 1) * length)
    crosses = ((F.col("sequence_id") * length < F.col("part_start"))
               | ((F.col("sequence_id") + 1) * length > F.col("part_start") + F.col("part_tokens")))
    return cut.select(
        "doc_id", (begin - F.col("at")).alias("start"), "sequence_id", (begin % length).alias("offset"),
        (end - begin).alias("n_tokens"), F.col("n_tokens").alias("doc_tokens"), crosses.alias("boundary"),
        F.substring("ids", (1 + 4 * (begin - F.col("at"))).cast("int"), (4 * (end - begin)).cast("int")).alias("ids"))


def sequences(pieces: DataFrame) -> DataFrame:
    """Join packed pieces into rows of sequence_id, doc_ids and ids; a group holds at most one sequence."""
    rows = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(rows.alias("p")).select(
        "sequence_id", F.col("p.doc_id").alias("doc_ids"),
        F.aggregate("p", F.lit(b""), lambda a, p: F.concat(a, p.ids)).alias("ids"))

"""Near-duplicate texts by one-permutation MinHash.

Each text's word shingles are hashed once and dealt into bins by their first
bits; the smallest hash of each bin makes the sketch, and an empty bin borrows
from one that isn't (optimal densification).  Texts that agree in a band of
bins meet in a bucket, where each is first compared with one hub.  A bitmap in
which each shingle flips one bit bounds how far two sets are apart, which rules
out most edited copies that are not alike enough.  Links are confirmed on the
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.graph import linked_groups, meeting
from shoptide.sinks.stored import stored
from shoptide.llm.words import hash_words, mixed, shingle_hashes

ROWS = 1024
BINS, BANDS = 256, 32
PARITY = 512
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of size words of each text, sorted, and the texts' bounds.

    A text with fewer words has its whole sequence as one shingle, one without
    words has none.  A to Z are read as a to z.
    """
    words = hash_words(texts, fold_case=True)
    counts = np.diff(words.bounds)
    hashes = [shingle_hashes(words.hashes, size)]
    rows = np.repeat(np.arange(len(counts)), counts)
    whole = rows[:len(hashes[0])] == rows[size - 1:] if len(hashes[0]) else np.empty(0, dtype=bool)
    hashes, rows = [hashes[0][whole]], [rows[:len(whole)][whole]]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            sequence = np.zeros(len(short), dtype=np.uint64)
            for place in range(length):
                sequence = mixed(sequence + words.hashes[words.bounds[short] + place] + np.uint64(place + 1))
            hashes.append(mixed(sequence + np.uint64(length)))
            rows.append(short)
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(counts) + 1))


def sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin for each set that isn't empty."""
    sizes = np.diff(bounds)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    bins = (hashes >> np.uint64(56)).astype(np.int64)
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (bins[1:] != bins[:-1]) | (rows[1:] != rows[:-1])
    sketch = np.zeros((len(sizes), BINS), dtype=np.uint64)
    filled = np.zeros((len(sizes), BINS), dtype=bool)
    sketch[rows[first], bins[first]] = hashes[first]
    filled[rows[first], bins[first]] = True
    row, place = np.nonzero(~filled & (sizes > 0)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        lender = (mixed(place.astype(np.uint64) * _ODD + np.uint64(attempt)) % np.uint64(BINS)).astype(np.int64)
        found = filled[row, lender]
        sketch[row[found], place[found]] = sketch[row[found], lender[found]]
        row, place = row[~found], place[~found]
    return sketch


def parities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """PARITY bits for each set, in which each hash flips one, as 64-bit numbers."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = rows * PARITY + (hashes % np.uint64(PARITY)).astype(np.int64)
    odd = np.bincount(places, minlength=(len(bounds) - 1) * PARITY) % 2 == 1
    return np.packbits(odd.reshape(-1, PARITY), axis=1).view(np.int64)


def sketch_texts(docs: DataFrame, size: int) -> DataFrame:
    """For each row of docs: doc_id, n_shingles, print (equal for equal sets), bands, bits (one per bin) and parity."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                hashes, bounds = shingle_sets(rows["text"], size)
                bins = sketches(hashes, bounds)
                prints = np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes), dtype=np.uint64)])[bounds])
                bands = np.zeros((rows.num_rows, BANDS), dtype=np.uint64)
                for place in range(BINS // BANDS):
                    bands = mixed(bands + bins[:, place::BINS // BANDS] + np.arange(BANDS, dtype=np.uint64) * _ODD)
                bits = np.packbits((mixed(bins) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
                lists = lambda table: pa.FixedSizeListArray.from_arrays(pa.array(table.view(np.int64).ravel()), table.shape[1]).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(np.diff(bounds)), pa.array(prints.view(np.int64)), lists(bands), lists(bits), lists(parities(hashes, bounds))],
                    names=["doc_id", "n_shingles", "print", "bands", "bits", "parity"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, print long, bands array<long>, bits array<long>, parity array<long>")


def group_near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Label each doc_id of docs (doc_id, text) with the smallest one reachable over links.

    Two texts are linked if their sets of shingles of size words have at least
    similarity of their union in common.  Returns doc_id, n_shingles and
    component_id.  Texts without words, and null ones, are linked with nothing.
    Rows that repeat a doc_id are one document, with the larger of their sets.
    Other columns are ignored.
    """
    known = stored(sketch_texts(docs, size))
    # Texts with equal sets are one from here on, however many there are.
    firsts = (known.where("n_shingles > 0").groupBy("print", "n_shingles")
              .agg(F.min("doc_id").alias("id"), *(F.first(name).alias(name) for name in ("bands", "bits", "parity"))))
    firsts = stored(firsts)
    members = meeting(firsts.select("id", F.explode("bands").alias("bucket")))
    sketches_of = firsts.select("id", F.struct("n_shingles", "bits", "parity").alias("sketch"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                hashes, bounds = shingle_sets(rows["text"], size)
                lists = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(hashes.view(np.int64))).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows["id"], lists], names=["id", "shingles"])

    # Only texts that meet others can have links.  Their sets are made once, so no later step moves the texts again.
    known_sets = stored(texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
                        .mapInArrow(sets, "id long, shingles array<long>"))

    def near(a: Column, b: Column) -> Column:
        differing = lambda name, size: sum((F.bit_count(a[name][i].bitwiseXOR(b[name][i])) for i in range(size // 64)), F.lit(0))
        apart = differing("bits", BINS)
        # Half of the bins that differ differ in their bit.  Small sets fill few bins and the rest are copies, so chance moves
        # their bits together; the limit is eight deviations away, and beyond all bits for the smallest sets.
        expected = BINS * (1 - similarity) / 2
        least = F.least(a["n_shingles"], b["n_shingles"])
        filled = 1 - F.exp(-least / BINS)
        # No more bits of parity differ than shingles do, and so many may.
        most = (a["n_shingles"] + b["n_shingles"]) * ((1 - similarity) / (1 + similarity)) + 1e-6
        return ((least >= similarity * F.greatest(a["n_shingles"], b["n_shingles"]) - 1e-9) & (differing("parity", PARITY) <= most)
                & (apart <= expected + 8 * F.sqrt(expected / filled)))

    def confirm(pairs: DataFrame) -> DataFrame:
        one = lambda name: known_sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
        common = F.size(F.array_intersect("set_a", "set_b"))
        return pairs.join(one("a"), "a").join(one("b"), "b").where(
            common >= F.lit(similarity) * (F.size("set_a") + F.size("set_b") - common) - 1e-9)

    groups = linked_groups(members, near, confirm, sketches_of)
    first = firsts.select("print", "n_shingles", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "print", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return known.drop("bands", "bits", "parity").join(first, ["print", "n_shingles"], "left").groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component_id", "doc_id")).alias("component_id"))

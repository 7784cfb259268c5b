"""Periodic runs: stretches of a text in which a sequence of words repeats at once, four times or more.

Periods are proposed by string synchronising sets.  At each scale s (a power of
two) a position is selected when the hash of the s words from it, or from s
words later, is the least of all in between, so equal stretches of 2 s words are
selected alike.  Inside a run of period p, s <= p < 2 s, two selected positions
with equal words after them therefore lie exactly p apart.  Positions inside a
run of a much smaller period are left out, which keeps the sets small; those runs
are known from smaller scales, and periods below SMALL come from comparing each
word with the one q places later.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.words import hash_words, mixed

REPEATS = 4
SMALL = 8
BATCH = 4 << 20  # bytes of text handled at once; a longer text is handled alone
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of true values begins and ends."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _small_periods(words: np.ndarray) -> Iterator[np.ndarray]:
    for period in range(1, min(SMALL, len(words))):
        first, last = _stretches(words[period:] == words[:-period])
        long = last - first >= (REPEATS - 1) * period
        yield np.stack([first[long], last[long] + period, np.full(long.sum(), period)], axis=1)


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each width consecutive values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, NEVER)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1:width - 1 + count])


def _synchronised(names: np.ndarray, covered: np.ndarray, scale: int) -> np.ndarray:
    """Selected positions; names hash the next scale words, and covered positions are left out."""
    names = np.where(covered, NEVER, names)
    least = _least_ahead(names, scale + 1)
    return np.flatnonzero((least != NEVER) & ((least == names[:len(least)]) | (least == names[scale:scale + len(least)])))


def _proposals(places: np.ndarray, contexts: np.ndarray, scale: int) -> np.ndarray:
    """Stretches (first, last, period) known to equal what follows one period later, from pairs of equal contexts."""
    order = np.lexsort([places, contexts])
    places, contexts = places[order], contexts[order]
    apart = np.diff(places)
    pairs = np.flatnonzero((contexts[1:] == contexts[:-1]) & (apart >= scale) & (apart < 2 * scale))
    first, period = places[pairs], apart[pairs]
    order = np.lexsort([first, period])
    first, period = first[order], period[order]
    if not len(first):
        return np.empty((0, 3), np.int64)
    opens = np.concatenate([[True], (np.diff(period) != 0) | (np.diff(first) > 2 * scale)])
    opens = np.flatnonzero(opens)
    last = np.append(opens[1:], len(first)) - 1
    return np.stack([first[opens], first[last] + 2 * scale, period[opens]], axis=1)


def _extend(words: np.ndarray, found: np.ndarray, scale: int) -> np.ndarray:
    """Extend each stretch both ways while words one period apart are equal."""
    first, last, period = found.T.copy()
    ahead = np.arange(scale)
    for ends, step in ((first, -1), (last, 1)):
        open_ends = np.arange(len(found))
        while len(open_ends):
            places = ends[open_ends, None] + (ahead if step > 0 else -1 - ahead)
            later = places + period[open_ends, None]
            inside = (places >= 0) & (later < len(words))
            same = inside & (words[np.where(inside, places, 0)] == words[np.where(inside, later, 0)])
            grown = np.where(same.all(axis=1), scale, same.argmin(axis=1))
            ends[open_ends] += step * grown
            open_ends = open_ends[grown == scale]
    return np.stack([first, last, period], axis=1)


def _cover(runs: np.ndarray, scale: int, count: int) -> np.ndarray:
    """Positions whose next scale words lie in a run of a period of at most scale / 4."""
    runs = runs[(runs[:, 2] * 4 <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    edges = np.zeros(count + 1, np.int32)
    np.add.at(edges, runs[:, 0], 1)
    np.add.at(edges, np.minimum(runs[:, 1] - scale + 1, count), -1)
    return np.cumsum(edges[:-1]) > 0


def word_runs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four periods or more in texts whose words are given as in words.Words.

    Returns (start, length, period) of each run, by text, start and period,
    with the start counted from the text's first word, and the bounds of each
    text's runs.
    """
    count = len(bounds) - 1
    # each text ends in a value of its own, so no run crosses texts
    words = np.insert(hashes, bounds[1:], mixed(np.arange(count, dtype=np.uint64) + np.uint64(1 << 40)))
    starts = bounds[:-1] + np.arange(count)
    runs = np.concatenate([np.empty((0, 3), np.int64), *_small_periods(words)])
    names, scale = words, 1
    while scale * REPEATS <= np.diff(bounds).max(initial=0):
        doubled = mixed(names[:-scale] * np.uint64(0x9E3779B97F4A7C15) + mixed(names[scale:]))
        if scale >= SMALL:
            chosen = _synchronised(names, _cover(runs, scale, len(names)), scale)
            found = _proposals(chosen, doubled[chosen], scale)
            # a run of four periods reaches less than one scale beyond its outermost pairs
            found = found[found[:, 1] - found[:, 0] + 2 * scale >= (REPEATS - 1) * found[:, 2]]
            found = _extend(words, found, scale)
            found = found[found[:, 1] - found[:, 0] >= (REPEATS - 1) * found[:, 2]]
            found[:, 1] += found[:, 2]
            runs = np.concatenate([runs, found])
        names, scale = doubled, 2 * scale
    # a run also repeats at multiples of its period, between the same ends
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    again = (np.diff(runs[:, :2], axis=0) == 0).all(axis=1)
    runs = runs[np.concatenate([[True], ~again])[:len(runs)]]
    runs = runs[np.lexsort([runs[:, 2], runs[:, 0]])]
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    found = np.stack([runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return found, np.searchsorted(text, np.arange(count + 1))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts pass BATCH bytes."""
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BATCH, side="right")))
        yield batch.slice(first, last - first)
        first = last


def _collapse(text: str | None, runs: np.ndarray) -> str:
    words = (text or "").encode().split()
    if len(runs):
        dropped = np.zeros(len(words), dtype=bool)
        for start, length, period in runs:
            dropped[start + period:start + length] = True
        words = compress(words, ~dropped)
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """Find the periodic runs of each row of docs (doc_id, text), and its text with each run cut to one period.

    A run is a stretch of at least least_length words and four times its
    smallest period that cannot be extended; runs may overlap.  Words are runs of
    characters other than space and the control characters from tab to carriage
    return.  The result has doc_id, runs (start, length and period in words, by
    start and period) and text: the words left, joined by single spaces.  A null
    text has no words.  Other columns are ignored, and repeated rows are handled
    alike.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch):
                words = hash_words(rows["text"])
                runs, bounds = word_runs(words.hashes, words.bounds)
                long = runs[:, 1] >= least_length
                runs, bounds = runs[long], np.concatenate([[0], np.cumsum(long)])[bounds]
                texts = [_collapse(text.as_py(), runs[bounds[i]:bounds[i + 1]]) for i, text in enumerate(rows["text"])]
                fields = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], fields=list(run))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields), pa.array(texts, pa.string())],
                    names=["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")

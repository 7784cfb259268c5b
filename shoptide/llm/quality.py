"""Quality rules: label each line as content or boilerplate, and keep texts that are mostly content.

Lines are labelled together by a linear-chain conditional random field with
two states.  Its inputs are simple counts per line (symbols, capitals, digits,
words that repeat nearby), each cut into ranges with one weight per range, so a
batch of texts is labelled with a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.words import hash_lines, hash_words, repeats, shingle_hashes, text_bytes, mixed

ROWS = 256
CONTENT, BOILERPLATE = 0, 1

# Upper ends of each count's ranges.  The shares are of a line's characters, or of its words where it says so.
RANGES = {
    "symbols": (0.0, 0.02, 0.05, 0.12),
    "capitals": (0.06, 0.15, 0.4),
    "shouts": (0.0, 0.01, 0.04),
    "digits": (0.0, 0.05, 0.2),
    "nearby_repeats": (0.05, 0.15, 0.35, 0.6),  # of words: equal to one of the four words before
    "words": (0, 2, 5, 12),  # a number, not a share
    "repeated_line": (0,),
}
SIZES = [len(r) + 1 for r in RANGES.values()]
STARTS = np.concatenate([[0], np.cumsum(SIZES)[:-1]])


class LineModel(NamedTuple):
    """Weights of each range for boilerplate against content, and of each step between states."""

    emissions: np.ndarray
    steps: np.ndarray


def _mask(characters: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[np.frombuffer(characters, dtype=np.uint8)] = True
    return found


BASE_SYMBOLS = _mask(b"#*$%&|<>")
SYMBOLS = _mask(b"#*$%&|<>~^=_{}[]\\/@+")
CAPITALS = _mask(bytes(range(65, 91)))
SHOUTS = _mask(b"!?")
DIGITS = _mask(b"0123456789")
GAPS = _mask(b" \t\n\v\f\r")
CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80


class Measured(NamedTuple):
    """Counts per text, and per line its text's index and the ranges its counts fall into."""

    counts: dict[str, np.ndarray]
    line_bounds: np.ndarray
    line_chars: np.ndarray
    ranges: np.ndarray


def measure(texts: pa.Array) -> Measured:
    """Count words, symbols and repetition in each text and line."""
    data, bounds = text_bytes(texts)
    words = hash_words(texts)
    n = len(bounds) - 1
    starts = np.concatenate([[0], np.flatnonzero(data == 10)[:-1] + 1]) if n else np.empty(0, np.int64)
    line_bounds = np.searchsorted(starts, bounds)
    line_text = np.repeat(np.arange(n), np.diff(line_bounds))
    per_line = lambda table: np.add.reduceat(table[data], starts, dtype=np.int64) if n else np.empty(0, np.int64)
    per_text = lambda values, ends: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])

    gaps = GAPS[data]
    begins = ~gaps
    begins[1:] &= gaps[:-1]
    line_words = np.add.reduceat(begins, starts, dtype=np.int64) if n else np.empty(0, np.int64)
    chars = per_line(CHARACTER_STARTS)
    word_chars = per_line(CHARACTER_STARTS & ~GAPS)

    word_text = np.repeat(np.arange(n, dtype=np.uint64), np.diff(words.bounds))
    windows = shingle_hashes(words.hashes, 5)
    inside = np.zeros(len(windows), dtype=bool)
    if len(windows):
        inside = word_text[:len(windows)] == word_text[4:]
        windows = mixed(windows + word_text[:len(windows)] * np.uint64(0x9E3779B97F4A7C15))
    found = np.flatnonzero(inside)
    shared = found[repeats(windows[found])[1]]
    cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(cover, shared, 1)
    np.add.at(cover, shared + 5, -1)
    covered = np.cumsum(cover)[:-1] > 0

    lines = mixed(hash_lines(data, starts) + line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    worded = np.flatnonzero(line_words > 0)
    again = np.zeros(len(starts), dtype=bool)
    again[worded[repeats(lines[worded])[0]]] = True

    near = np.zeros(len(words.hashes), dtype=bool)
    word_line = np.repeat(np.arange(len(starts)), line_words)
    for gap in range(1, 5):
        near[gap:] |= (words.hashes[gap:] == words.hashes[:-gap]) & (word_line[gap:] == word_line[:-gap])
    line_near = np.bincount(word_line[near], minlength=len(starts))

    size = np.maximum(chars, 1)
    measured = {
        "symbols": per_line(SYMBOLS) / size, "capitals": per_line(CAPITALS) / size, "shouts": per_line(SHOUTS) / size,
        "digits": per_line(DIGITS) / size, "nearby_repeats": line_near / np.maximum(line_words, 1),
        "words": line_words, "repeated_line": again,
    }
    ranges = np.stack([start + np.searchsorted(RANGES[name], measured[name]) for start, name in zip(STARTS, RANGES, strict=True)], axis=1)
    counts = {
        "n_words": np.diff(words.bounds), "word_chars": per_text(word_chars, line_bounds),
        "n_symbols": per_text(per_line(BASE_SYMBOLS), line_bounds), "n_dup_lines": per_text(again, line_bounds),
        "n_repeat_words": per_text(covered, words.bounds),
    }
    return Measured(counts, line_bounds, word_chars, ranges)


def _by_place(line_bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place in a text: the texts that have a line there, longest first, and those lines."""
    sizes = np.diff(line_bounds)
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order]
    for place in range(int(falling[0]) if len(falling) else 0):
        texts = order[:np.searchsorted(-falling, -place)]
        yield texts, line_bounds[texts] + place


def label_lines(measured: Measured, model: LineModel) -> np.ndarray:
    """The likeliest sequence of states of each text's lines (Viterbi)."""
    gain = model.emissions[measured.ranges].sum(axis=1)
    came = np.zeros((len(gain), 2), dtype=np.int8)
    best = np.zeros((len(measured.line_bounds) - 1, 2))
    for place, (texts, lines) in enumerate(_by_place(measured.line_bounds)):
        if place:
            paths = best[texts][:, :, None] + model.steps
            came[lines] = paths.argmax(axis=1)
            best[texts] = paths.max(axis=1)
        best[texts, BOILERPLATE] += gain[lines]
    states = np.zeros(len(gain), dtype=np.int8)
    now = best.argmax(axis=1)
    for texts, lines in reversed(list(_by_place(measured.line_bounds))):
        states[lines] = now[texts]
        now[texts] = came[lines, now[texts]]
    return states


def fit_line_model(samples: pa.Array, boilerplate: np.ndarray, rounds: int = 150, rate: float = 0.1) -> LineModel:
    """Fit weights by conditional likelihood; every line of a text carries the text's label.

    With texts of one label only there is nothing to tell apart, and the model
    takes every line for content.
    """
    model = LineModel(np.zeros(sum(SIZES)), np.zeros((2, 2)))
    if len(set(boilerplate.tolist())) < 2:
        return model
    measured = measure(samples)
    sizes = np.diff(measured.line_bounds)
    truth = np.repeat(boilerplate.astype(np.int64), sizes)
    weight = np.repeat(1.0 / np.maximum(sizes, 1), sizes)  # texts count alike, however long
    places = list(_by_place(measured.line_bounds))
    share = np.where(truth == 1, 0.5 / boilerplate.mean(), 0.5 / (1 - boilerplate.mean())) * weight / len(sizes)
    moments = [np.zeros(len(model.emissions) + 4) for _ in range(2)]
    for turn in range(1, rounds + 1):
        gain = np.stack([np.zeros(len(truth)), model.emissions[measured.ranges].sum(axis=1)], axis=1)
        ahead, behind = gain.copy(), np.zeros_like(gain)
        for _, lines in places[1:]:
            ahead[lines] += np.logaddexp.reduce(ahead[lines - 1][:, :, None] + model.steps, axis=1)
        for _, lines in reversed(places[1:]):
            behind[lines - 1] = np.logaddexp.reduce((behind[lines] + gain[lines])[:, None, :] + model.steps, axis=2)
        state = ahead + behind
        state = np.exp(state - np.logaddexp.reduce(state, axis=1)[:, None])
        missed = (truth - state[:, BOILERPLATE]) * share
        slope = np.bincount(measured.ranges.ravel(), np.repeat(missed, len(SIZES)), len(model.emissions))
        later = np.concatenate([x for _, x in places[1:]]) if len(places) > 1 else np.empty(0, np.int64)
        pair = ahead[later - 1][:, :, None] + model.steps + (behind[later] + gain[later])[:, None, :]
        pair = np.exp(pair - np.logaddexp.reduce(pair.reshape(-1, 4), axis=1)[:, None, None])
        step = -(pair * share[later][:, None, None]).sum(axis=0)
        np.add.at(step, (truth[later - 1], truth[later]), share[later])
        slope = np.concatenate([slope, step.ravel()]) - 1e-4 * np.concatenate([model.emissions, model.steps.ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
        move = rate * (moments[0] / (1 - 0.9 ** turn)) / (np.sqrt(moments[1] / (1 - 0.99 ** turn)) + 1e-9)
        model = LineModel(model.emissions + move[:-4], model.steps + move[-4:].reshape(2, 2))
    return model


def train_line_model(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> LineModel:
    """Fit on at most sample labelled texts (doc_id, quality), chosen by a hash of doc_id.

    Rows without a label, and labels without a document, take no part.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toArrow()
    return fit_line_model(rows["text"].combine_chunks(), 1 - rows["quality"].to_numpy())


def _judge(texts: pa.Array, model: LineModel, least_content: float) -> dict[str, np.ndarray]:
    measured = measure(texts)
    found = measured.counts
    content = label_lines(measured, model) == CONTENT
    # a line weighs as much as its words are long, so that short lines decide little
    total = np.concatenate([[0], np.cumsum(measured.line_chars)])
    good = np.concatenate([[0], np.cumsum(measured.line_chars * content)])
    share = np.diff(good[measured.line_bounds]) / np.maximum(np.diff(total[measured.line_bounds]), 1)
    failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
    return {**found, "base_failed": failed, "content_share": share, "kept": ~failed & (share >= least_content)}


def judge_texts(docs: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """Counts, content share and verdict for each row of docs (doc_id, text).

    A text is kept if it has ten words or more, at most a fifth of them lies in
    five-word runs that occur twice, and at least least_content of its characters
    lie in content lines.  A null text has no words.  Other columns are ignored, and
    repeated rows are judged alike.
    """
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, content_share double, kept boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                found = _judge(rows["text"], model, least_content)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, found.values())], names=["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, schema)


def keep_good_texts(docs: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """The rows of docs that judge_texts keeps, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                yield rows.filter(pa.array(_judge(rows["text"], model, least_content)["kept"]))

    return docs.mapInArrow(keep, docs.schema)

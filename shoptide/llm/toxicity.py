"""Toxicity of texts whose words may be disguised.

A disguised word is read as the output of a noisy channel: digits and signs
may stand for letters, letters may be repeated, and spaces or dots may stand
between them.  Each such word spans a lattice of readings, and Viterbi decoding
under a character model of the corpus picks the likeliest.  Other words have one
reading only.  The restored text is scored by the words, and beginnings of
words, that labelled toxic texts share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.words import hash_prefixes, hash_words, text_bytes

ROWS = 256
PREFIXES = (4, 6, 8)
# Letters that a digit or sign may stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "*": "aeiou"}
_SIGNS = re.escape("".join(READINGS))
# A word of letters and signs mixed, or one that repeats a letter three times; longer ones are keys or addresses.
DISGUISED = re.compile(rf"(?=.{{3,32}}$)(?:[{_SIGNS}]*[a-z]+[{_SIGNS}][a-z{_SIGNS}]*|[{_SIGNS}]+[a-z][a-z{_SIGNS}]*|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*)[.,;:?]*")
SPACED = re.compile(r"(?<!\S)\S(?:[ .\-_]\S){3,}(?!\S)")
_GAPS = re.compile(r"(\s+)")
_BETWEEN = re.compile(r"[ .\-_]")
_RUN = re.compile(r"(.)\1*", re.DOTALL)


class ToxicityModel(NamedTuple):
    """Log probabilities of a letter after two others, features that mark toxic texts, and how their weights combine."""

    letters: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    slopes: np.ndarray


def _letter_codes(data: np.ndarray) -> np.ndarray:
    codes = np.zeros(256, dtype=np.int64)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    return codes[data]


def letter_model(docs: DataFrame) -> np.ndarray:
    """A trigram model of the letters a to z, with 0 for all else, counted over every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 ** 3, dtype=np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                codes = _letter_codes(text_bytes(batch["text"].slice(first, ROWS))[0])
                total += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27 ** 3)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(27 ** 3)), pa.array(total)], names=["place", "n"])

    counts = np.zeros(27 ** 3)
    for row in docs.select(F.col("text").cast("string")).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[row.place] = row.n
    counts = counts.reshape(27, 27, 27)
    pairs = counts.sum(axis=0) + 0.5
    back = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((counts + 5 * back) / (counts.sum(axis=2, keepdims=True) + 5))


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 0


def restore_word(word: str, letters: np.ndarray) -> str:
    """The likeliest reading of one disguised word in lower case."""
    if len(word) > 3 and _BETWEEN.search(word):
        word = _BETWEEN.sub("", word)
    word = word.rstrip("!*|+")
    word = word.rstrip("$") if word.endswith("$$") else word
    beam = {(0, 0): (0.0, "")}  # the two last letters, and the best reading that ends in them
    for run in _RUN.finditer(word):
        sign, length = run[1], run.end() - run.start()
        options = [letter * n for letter in READINGS.get(sign, sign) for n in ({1, 2} if length > 2 else {length})]
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (first, second), (score, text) in beam.items():
            for option in options:
                a, b, total = first, second, score
                for letter in option:
                    total += letters[a, b, _code(letter)]
                    a, b = b, _code(letter)
                if (a, b) not in after or total > after[a, b][0]:
                    after[a, b] = total, text + option
        beam = after
    return max((score + letters[a, b, 0], text) for (a, b), (score, text) in beam.items())[1]


class Restorer(dict):
    """Readings of the words met so far; most words read as themselves."""

    def __init__(self, letters: np.ndarray, limit: int = 300_000):
        super().__init__()
        self.letters, self.limit = letters, limit

    def __missing__(self, word: str) -> str:
        if len(self) >= self.limit:
            self.clear()
        self[word] = reading = restore_word(word, self.letters) if DISGUISED.fullmatch(word) else word
        return reading

    def restore(self, text: str | None) -> str:
        """The text in lower case with each disguised word replaced by its likeliest reading."""
        text = "".join(map(self.__getitem__, _GAPS.split((text or "").lower())))
        return SPACED.sub(lambda m: restore_word(m[0], self.letters), text)


_STRIPPED = str.maketrans(dict.fromkeys(".,;:!?\"'()#%&*$|=", " "))


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and its first letters, the words they are of, and the texts that the words are in."""
    column = pa.array([text.translate(_STRIPPED) for text in texts], pa.large_string())
    words = hash_words(column)
    starts, of = hash_prefixes(column, PREFIXES)
    return (np.concatenate([words.hashes, starts]), np.concatenate([np.arange(len(words.hashes)), of]),
            np.repeat(np.arange(len(texts)), np.diff(words.bounds)))


def _strongest(texts: list[str], features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The log odds of each text's three most toxic words, above those of the least weight."""
    strongest = np.zeros((len(texts), 3))
    if not len(features):
        return strongest
    hashes, words, rows = _features(texts)
    places = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    hit = features[places] == hashes
    odds = np.zeros(len(rows))
    np.maximum.at(odds, words[hit], weights[places[hit]])
    found = np.flatnonzero(odds)
    found = found[np.lexsort((-odds[found], rows[found]))]
    place = np.arange(len(found)) - np.searchsorted(rows[found], rows[found])
    top = place < 3
    strongest[rows[found[top]], place[top]] = odds[found[top]]
    return strongest


def _fit_slopes(inputs: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, with a slight pull to zero."""
    inputs = np.column_stack([np.ones(len(inputs)), inputs])
    slopes = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ slopes, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(slopes))
        slopes += np.linalg.solve(curve, inputs.T @ (toxic - chance) - 0.1 * slopes)
    return slopes


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, least_weight: float = 0.2) -> ToxicityModel:
    """Learn from every text's letters and at most sample labelled texts (doc_id, toxic), chosen by a hash of doc_id.

    A feature is a word or its first letters.  Its weight is the lower bound, at
    three standard deviations, of the share of toxic texts among the sampled
    ones that hold it.  How the weights of a text's words combine is fitted on
    the same sample.  Without toxic samples every text gets the same score.
    """
    letters = letter_model(docs)
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                hashes, words, of = _features([restorer.restore(text) for text in rows["text"].to_pylist()])
                texts = of[words]
                order = np.lexsort((texts, hashes))
                hashes, texts = hashes[order], texts[order]
                new = np.ones(len(hashes), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
                toxic = rows["toxic"].to_numpy()[texts[new]]
                found, starts, n = np.unique(hashes[new], return_index=True, return_counts=True)
                bad = np.add.reduceat(toxic, starts, dtype=np.int64) if len(found) else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n), pa.array(bad)], names=["feature", "n", "bad"])

    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))
    counts = rows.mapInArrow(count, "feature long, n long, bad long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    share, n = F.col("bad") / F.col("n"), F.col("n")
    bound = (share + 4.5 / n - 3 * F.sqrt(share * (1 - share) / n + 2.25 / (n * n))) / (1 + 9 / n)
    table = counts.select("feature", bound.alias("weight")).where(F.col("weight") >= least_weight).orderBy("feature").toArrow()
    features = table["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    weight = table["weight"].to_numpy()[order]
    features, weights = features[order], np.log(weight / (1 - weight)) - np.log(least_weight / (1 - least_weight)) + 1e-6

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                found = _strongest([restorer.restore(text) for text in rows["text"].to_pylist()], features, weights)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), rows["toxic"]], names=["a", "b", "c", "toxic"])

    fitted = rows.mapInArrow(inputs, "a double, b double, c double, toxic int").toArrow()
    table = np.column_stack([fitted[c].to_numpy() for c in ("a", "b", "c", "toxic")])
    table = table[np.lexsort(table.T)]  # sums of one order, so that reruns agree
    slopes = _fit_slopes(table[:, :3], table[:, 3])
    return ToxicityModel(letters, features, weights, slopes)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, from 0 to 1, for each row of docs (doc_id, text).

    Empty and null texts score like texts without toxic words; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.letters)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                texts = [restorer.restore(text) for text in rows["text"].to_pylist()]
                odds = model.slopes[0] + _strongest(texts, model.features, model.weights) @ model.slopes[1:]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")

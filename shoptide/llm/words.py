"""Words of Arrow text columns as 64-bit hashes, computed with numpy over whole batches.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  No Python object is made per word, so a batch costs
a few passes over its bytes, and memory beyond the batch is bounded by one
block of BLOCK bytes however long a text is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 21
SEPARATORS = np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8)
_FACTOR = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Hashes of all words of a batch in order; row i has those from bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
    if fold_case:
        values[65:91] = values[97:123]
    values[SEPARATORS] = 0
    return values


_tables: dict[str, np.ndarray] = {}


def _table(name: str) -> np.ndarray:
    """Lookup tables, made on first use in each process."""
    if not _tables:
        _tables["powers"] = _powers(_FACTOR, BLOCK)
        _tables["inverse"] = _powers(pow(_FACTOR, -1, 1 << 64), BLOCK)
        _tables["exact"] = _byte_values(False)
        _tables["folded"] = _byte_values(True)
        _tables["lines"] = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
        gaps = np.zeros(256, dtype=bool)
        gaps[SEPARATORS] = True
        _tables["gaps"] = gaps
    return _tables[name]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each ended by a newline, and the texts' bounds; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = pa.large_string()
    texts = pc.binary_join_element_wise(texts.cast(kind).fill_null(""), pa.scalar("", kind), pa.scalar("\n", kind))
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _blocks(gaps: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a buffer into blocks of at most BLOCK bytes that split no word; a longer word is one block."""
    first = 0
    while first < len(gaps):
        last = min(first + BLOCK, len(gaps))
        if not gaps[last - 1]:
            inside = np.flatnonzero(gaps[first:last])
            last = first + int(inside[-1]) + 1 if len(inside) else last + int(np.argmax(gaps[last:]))
        yield first, last
        first = last


def _hash_runs(data: np.ndarray, values: np.ndarray, ends: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the bytes from each place in begins to the next place in ends; returns hashes and places."""
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for first, last in _blocks(ends):
        if last - first > BLOCK:
            digest = hashlib.blake2b(values[data[first:last]].tobytes(), digest_size=8).digest()
            hashes.append(np.frombuffer(digest, dtype=np.uint64))
            places.append(np.array([first]))
            continue
        starts = np.flatnonzero(begins[first:last])
        if len(starts):
            weighted = values[data[first:last]] * _table("powers")[:last - first]
            hashes.append(np.add.reduceat(weighted, starts) * _table("inverse")[starts])
            places.append(starts + first)
    return mixed(np.concatenate(hashes)), np.concatenate(places)


def _begins(gaps: np.ndarray) -> np.ndarray:
    begins = ~gaps
    begins[1:] &= gaps[:-1]
    return begins


def hash_words(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Words:
    """Hash every word of every text; fold_case reads A to Z as a to z."""
    data, bounds = text_bytes(texts)
    gaps = _table("gaps")[data]
    hashes, places = _hash_runs(data, _table("folded" if fold_case else "exact"), gaps, _begins(gaps))
    return Words(hashes, np.searchsorted(places, bounds))


def hash_lines(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each newline-ended line of text_bytes' buffer, white space included."""
    begins = np.zeros(len(data), dtype=bool)
    begins[starts] = True
    return _hash_runs(data, _table("lines"), data == 10, begins)[0]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark keys equal to an earlier one, and keys that occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    shared = again.copy()
    shared[order[:-1][same]] = True
    return again, shared


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of size consecutive words."""
    total = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for place in range(size):
        total = mixed(total + words[place:place + len(total)] + np.uint64(place + 1))
    return total


def hash_prefixes(texts: pa.Array, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first bytes of each word, for each size that the word is longer than, and the words' indices.

    Letters A to Z are read as a to z.
    """
    data, _ = text_bytes(texts)
    gaps = _table("gaps")[data]
    values = _table("folded")
    places = np.flatnonzero(_begins(gaps))
    rows = np.arange(len(places))
    hashes, found, total = [], [], np.zeros(len(places), dtype=np.uint64)
    for place in range(max(sizes)):
        inside = ~gaps[places + place]  # each text ends in a gap, and shorter words have left
        places, rows, total = places[inside], rows[inside], total[inside]
        total = mixed(total + values[data[places + place]])
        if place + 1 in sizes:
            longer = ~gaps[places + place + 1]
            hashes.append(total[longer] + np.uint64(place))
            found.append(rows[longer])
    return np.concatenate(hashes), np.concatenate(found)

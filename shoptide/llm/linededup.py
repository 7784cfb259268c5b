"""Line deduplication that also finds slightly changed lines.

Lines are normalised, and equal ones become one.  If few words of a line are
edited, some run of three words stays as it was.  So each distinct line is put
into the buckets of RUNS of its runs, picked by their hashes, or of all pairs of
its words, and single words by place, if it is short.  Lines that meet in one are compared: first by bitmaps of their words, which rule out only
pairs that need too many edits, then by the edits themselves.  Of each connected
group only the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.graph import linked_groups, meeting
from shoptide.llm.words import hash_words, mixed, shingle_hashes
from shoptide.sinks.stored import stored

ROWS = 4096
# Lines of up to RUNS + 2 words have all their runs compared.
RUNS = 16
# Lines of up to so many words meet by any two words in order, and pairs of letters stand in for words in their bitmaps.
SHORT = 8
# Lines of up to so many words are also compared by characters.
LONG = 32
SPACES = "\t\r\v\f\u00a0\u3000"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"
# Digits are read as one digit and these signs are left out where lines are looked up, not where edits are counted.
DIGITS, SIGNS = bytes.maketrans(b"123456789", b"000000000"), b".,;:!?\"'()"


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, place (from 0), line (normalised) and line_id of each line of docs that isn't blank."""
    text = F.lower("text")
    for space in SPACES:  # much faster than translate()
        text = F.replace(text, F.lit(space), F.lit(" "))
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("place", "line")).withColumn("line", F.trim("line"))
    return lines.where("line <> ''").withColumn("line_id", F.xxhash64("line"))


def _spaced(line: Column) -> Column:
    """A normalised line with spaces around each character of scripts without spaces; null for most lines without any."""
    # Their characters take three bytes, so few other lines are searched for them.
    return F.when(F.octet_length(line) > 2 * F.char_length(line), F.trim(F.regexp_replace(line, UNSPACED, " $0 ")))


def _words(line: Column) -> Column:
    """A normalised line with spaces between words; in scripts without spaces each character is one."""
    return F.coalesce(_spaced(line), line)


def _bits(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Two halves of a set of 128 bits for each group of hashes, in which each hash sets one; empty groups have none."""
    halves = []
    for half in (0, 1):
        bits = np.where((hashes >> np.uint64(6)) & np.uint64(1) == half, np.uint64(1) << (hashes & np.uint64(63)), np.uint64(0))
        found = np.zeros(len(counts), dtype=np.uint64)
        if len(bits):
            found[counts > 0] = np.bitwise_or.reduceat(bits, starts[counts > 0])
        halves.append(found.view(np.int64))
    return halves


def _letter_pairs(lines: pa.Array, wanted: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of the pairs of neighbouring letters of the wanted lines."""
    texts = lines.filter(pa.array(wanted)).to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    pairs = mixed(letters * np.uint64(0x9E3779B97F4A7C15) + np.append(letters[1:], np.uint64(0)))
    inside = np.ones(len(pairs), dtype=bool)
    inside[ends[ends > 0] - 1] = False
    counts = np.zeros(len(lines), dtype=np.int64)
    counts[wanted] = np.diff(np.concatenate([[0], ends])) - 1
    return _bits(pairs[inside], np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)


def _word_pairs(hashes: np.ndarray, line: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of any two words, in order, of each short line, and of each word with its place from either end, and their lines."""
    places = np.flatnonzero(short[line])
    keys, at = [], []
    for gap in range(1, SHORT):
        first = places[:-gap][line[places[gap:]] == line[places[:-gap]]]
        keys.append(mixed(hashes[first] * np.uint64(0x9E3779B97F4A7C15) + hashes[first + gap]))
        at.append(line[first])
    # Where letters change in all words but one, that one keeps its place.
    for place in (places - np.searchsorted(line, line[places]), places - np.searchsorted(line, line[places], side="right")):
        keys.append(mixed(hashes[places] + place.astype(np.uint64)))
        at.append(line[places])
    return np.concatenate(keys), np.concatenate(at)


def _sketches(lines: DataFrame, least_words: int) -> DataFrame:
    """lines with keys (the buckets each one belongs to) and sketch.

    Lines of fewer than least_words words have neither, nor a text.  Of equal lines at least one has them.
    """
    fields = ["n", "chars", "words0", "words1", "letters0", "letters1"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                spaced = pc.coalesce(rows["spaced"], rows["line"]).cast(pa.binary()).to_pylist()
                words = hash_words(pa.array([line.translate(DIGITS, SIGNS) for line in spaced], pa.binary()).cast(pa.string()))
                n = np.diff(words.bounds)
                wanted = np.zeros(len(n), dtype=bool)
                wanted[np.unique(rows["line_id"].to_numpy(), return_index=True)[1]] = True
                wanted &= n >= least_words
                short = n <= SHORT
                line = np.repeat(np.arange(len(n)), n)
                runs = shingle_hashes(words.hashes, 3)
                whole = (line[:len(runs)] == line[2:]) & (wanted & ~short)[line[:len(runs)]] if len(runs) else np.empty(0, dtype=bool)
                keys, at = runs[whole], line[:len(runs)][whole]
                order = np.lexsort([keys, at])
                keys, at = keys[order], at[order]
                new = np.ones(len(keys), dtype=bool)
                new[1:] = (keys[1:] != keys[:-1]) | (at[1:] != at[:-1])
                keys, at = keys[new], at[new]
                picked = np.arange(len(at)) - np.searchsorted(at, at) < RUNS
                pairs, owners = _word_pairs(words.hashes, line, short & wanted)
                keys, at = np.concatenate([keys[picked], pairs]), np.concatenate([at[picked], owners])
                order = np.argsort(at, kind="stable")
                keys, at = keys[order], at[order]
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, np.arange(len(n) + 1)), pa.int32()), pa.array(keys.view(np.int64)))
                columns = [n, rows["chars"].to_numpy(), *_bits(words.hashes, words.bounds[:-1], n), *_letter_pairs(rows["line"], short & wanted)]
                sketches = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], names=fields, mask=pa.array(~wanted))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["place"], rows["line_id"], rows["line"], lists, sketches],
                                                 names=["doc_id", "place", "line_id", "line", "keys", "sketch"])

    found = lines.select("doc_id", "place", "line_id", "line", _spaced(F.col("line")).alias("spaced"), F.char_length("line").cast("long").alias("chars")).mapInArrow(
        sketch, "doc_id long, place int, line_id long, line string, keys array<long>, sketch struct<" + ", ".join(f"{name}: long" for name in fields) + ">")
    return found.withColumn("line", F.when(F.col("sketch").isNotNull(), F.col("line")))


def _apart(a: Column, b: Column, name: str) -> Column:
    return sum((F.bit_count(a[f"{name}{half}"].bitwiseXOR(b[f"{name}{half}"])) for half in (0, 1)), F.lit(0))


def _letters(line: Column) -> Column:
    """A text with one character for each word of line, below the surrogates; different words rarely share one."""
    codes = F.transform(F.split(_words(line), " +"), lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(0xD7FF)) + 1), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _edits_within(name: str, share: float) -> Column:
    """Whether at most share of the longer one of two texts needs an edit; few edits are tried first, as they take less work."""
    a, b = F.col(f"{name}_a"), F.col(f"{name}_b")
    most = F.floor(share * F.greatest(F.char_length(a), F.char_length(b)) + 1e-9)
    alike = F.lit(False)
    for limit in (most, F.least(F.lit(32), most)):
        alike = F.when(F.call_function("levenshtein", a, b, limit.cast("int")) >= 0, True).otherwise(alike)
    return alike


def repeated_lines(docs: DataFrame, least_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Places of lines that repeat an earlier one, exactly or nearly: doc_id and places (from 0, sorted).

    Lines of fewer than least_words words are repeats only if they are equal, and
    blank ones never are.  Others are alike if at most 1 - similarity of the longer one's words
    need an edit, or of its characters if both have up to LONG words.  The occurrence that stays is the first by doc_id and place.
    """
    lines = stored(_sketches(_lines(docs), least_words))
    sketched = lines.where("sketch is not null")

    def near(a: Column, b: Column) -> Column:
        most = lambda unit: (1 - similarity) * F.greatest(a[unit], b[unit]) + 1e-9
        # An edit takes one word away and adds one at most, or two pairs of letters each.
        by_words = (F.abs(a["n"] - b["n"]) <= most("n")) & (_apart(a, b, "words") <= 2 * most("n"))
        by_letters = (F.greatest(a["n"], b["n"]) <= SHORT) & (F.abs(a["chars"] - b["chars"]) <= most("chars")) & (_apart(a, b, "letters") <= 4 * most("chars"))
        return by_words | by_letters

    short = F.when(F.size(F.split(_words(F.col("line")), " +")) <= LONG, F.col("line"))

    def confirm(pairs: DataFrame) -> DataFrame:
        # Stored, their size is known, so few ids are sent to the texts; many deal the texts anew.
        wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct())
        met = sketched.select("line_id", "line").join(wanted, "line_id", "left_semi").dropDuplicates(["line_id"])
        texts = stored(met.select("line_id", _letters(F.col("line")).alias("words"), short.alias("line")))
        one = lambda name: texts.select(F.col("line_id").alias(name), F.col("words").alias(f"words_{name}"), F.col("line").alias(f"line_{name}"))
        return pairs.join(one("a"), "a").join(one("b"), "b").where(_edits_within("words", 1 - similarity) | _edits_within("line", 1 - similarity))

    members = meeting(sketched.select(F.col("line_id").alias("id"), F.explode("keys").alias("bucket")))
    sketches = sketched.select(F.col("line_id").alias("id"), "sketch").dropDuplicates(["id"])
    groups = linked_groups(members, near, confirm, sketches).select(F.col("node").alias("line_id"), "component")
    distinct = lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
    labelled = distinct.join(groups, "line_id", "left").withColumn("component", F.coalesce("component", "line_id"))
    kept = labelled.groupBy("component").agg(F.min("first").alias("stays"), F.sum("n").alias("total")).where("total > 1")
    stays = labelled.join(kept, "component").select("line_id", "stays")
    return (lines.select("line_id", "doc_id", "place").join(stays, "line_id")
            .where(F.struct("doc_id", "place") != F.col("stays")).groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("places")))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """docs without the lines that repeated_lines finds; other columns stay, and n_chars is the new text's length.

    Null and empty texts stay as they are.  Rows with one doc_id count as one
    document, so whole rows that repeat keep their lines.
    """
    places = repeated_lines(docs, **options).select(F.col("doc_id").alias("_doc"), F.col("places").alias("_places"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_places", i))
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(places, docs["doc_id"] == F.col("_doc"), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_places").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return joined.select(*docs.columns)

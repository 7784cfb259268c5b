"""Language-model scores of texts: prediction by partial matching over bytes, and a word-frequency baseline.

The byte model is a trie of the bytes before each byte: five of them, then
four, and so on down to none.  A byte that was never seen after its context
escapes to the next shorter one, where the bytes that the longer context has
seen are excluded.  How likely that is, is learned from how often it happens
in contexts seen as often, at the same place in a word.  Contexts of three to five bytes lie in tables that grow with
the corpus; all shorter ones fit into one array of fixed size.  Tasks hold that
array and the most frequent bytes in context, and look all others up by joins.
A text is coded in lower case, as its words with one space between them and an
end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm.words import hash_words, text_bytes
from shoptide.sinks.stored import stored

# Texts are handled together up to so many bytes; a longer one is handled alone.
SLICE = 1 << 21
HEAD = 1 << 18
NODES = 1 << 22
DEEP = 5
LONG_CONTEXTS = (3, 4, 5)
END = 10


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a column text into runs of rows of at most SLICE bytes, or of one row."""
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE, side="right")))
        yield batch.slice(first, last - first)
        first = last


def coded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as the model codes them, one after another, and where each starts."""
    data, bounds = text_bytes(texts)
    folded = np.arange(256, dtype=np.uint8)
    folded[65:91] += 32
    folded[9:14] = 32
    data = folded[data]
    kept = data != 32
    begins = np.flatnonzero(kept[1:] & ~kept[:-1]) + 1
    texts_of = np.searchsorted(bounds, begins, side="right")
    # a text's first word has no space before it
    inner = np.flatnonzero(texts_of[1:] == texts_of[:-1]) + 1
    first = texts_of[:1] if len(begins) else texts_of
    if len(first) and kept[bounds[first[0] - 1]] and begins[0] > bounds[first[0] - 1]:
        inner = np.concatenate([[0], inner])
    spaces = begins[inner] - 1
    kept[spaces] = True
    kept[bounds[1:] - 1] = True
    data[bounds[1:] - 1] = END
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[bounds[:-1]]


def _escaping(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Log10 probability of each byte (columns) in each context (rows), given that in the next shorter context."""
    seen = counts > 0
    kinds = seen.sum(axis=1, keepdims=True)
    size = np.maximum(counts.sum(axis=1, keepdims=True) + kinds, 1)
    left = np.maximum(1 - np.where(seen, 10.0 ** lower, 0).sum(axis=1, keepdims=True), 1e-12)
    escape = np.where(kinds > 0, np.log10(np.maximum(kinds, 1) / size) - np.log10(left), 0)
    return np.where(seen, np.log10(np.maximum(counts, 1) / size), escape + lower)


def short_model(counts: np.ndarray) -> np.ndarray:
    """Log10 probabilities from the counts of each byte after each two others, as an array with one axis for each of the three."""
    one = counts.sum(axis=0)
    lower = _escaping(one.sum(axis=0, keepdims=True), np.full((1, 256), -np.log10(256)))
    lower = _escaping(one, lower)
    return np.stack([_escaping(rows, lower).astype(np.float32) for rows in counts])


def byte_nodes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the DEEP before it as one number, the byte itself last; before a text stand ends."""
    nodes = np.zeros(len(data), dtype=np.int64)
    for back in range(DEEP, -1, -1):
        before = np.full(len(data), END, dtype=np.uint8)
        before[back:] = data[:max(0, len(data) - back)]
        for place in range(back):
            inside = starts + place
            before[inside[inside < len(data)]] = END
        nodes = (nodes << 8) | before
    return nodes


def _shortened(node: Column, order: int) -> Column:
    """A node with only the last order bytes of its context."""
    return node.bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))


def _letters(context: Column, order: int) -> Column:
    """How many bytes of a context follow its last space or end: what comes next depends on the word begun, hardly on those before."""
    found = F.lit(order)
    for place in range(order - 1, -1, -1):
        found = F.when(F.shiftright(context, 8 * place).bitwiseAND(255).isin(32, END), place).otherwise(found)
    return found


def _step(count: Column) -> Column:
    """Counts up to four stand alone, larger ones with those of their power of two."""
    return (F.least(count, F.lit(4)) + F.floor(F.log2(F.greatest(count / 4, F.lit(1))))).cast("int")


def _escape_rates(contexts: DataFrame) -> DataFrame:
    """How often a new byte follows contexts of each kind: letters, total_step and kinds_step, with events and new.

    Each byte of the training texts is taken out of its context in turn and
    counts as new if it occurs there only once.  There are a few thousand kinds at most.
    """
    event = lambda kinds, events, new: F.struct((F.col("kinds") - kinds).alias("k"), events.alias("events"), new.alias("new"))
    events = contexts.where("total > 1").select("letters", _step(F.col("total") - 1).alias("total_step"), F.inline(F.array(
        event(1, F.col("once"), F.col("once")), event(0, F.col("total") - F.col("once"), F.lit(0).cast("long")))))
    return events.where("k > 0 and events > 0").groupBy("letters", "total_step", _step(F.col("k")).alias("kinds_step")).agg(
        F.sum("events").alias("events"), F.sum("new").alias("new"))


def _contexts(nodes: DataFrame, order: int, lower: DataFrame | None) -> DataFrame:
    """Contexts of order bytes: seen (how often each byte followed), share (of one such time) and escape.

    escape is the log10 of what a byte not seen here keeps of its probability in
    the next shorter context, whose own contexts are in lower.
    """
    counts = nodes.groupBy(_shortened(F.col("node"), order).alias("node")).agg(F.sum("n").alias("n"))
    if lower is None:
        counts = counts.withColumn("part", F.lit(0.0))
    else:
        parts = lower.select("context", "share", F.explode("seen").alias("byte", "times")).select(
            (F.shiftleft("context", 8) + F.col("byte")).alias("short"), (F.col("times") * F.col("share")).alias("part"))
        counts = counts.withColumn("short", _shortened(F.col("node"), order - 1)).join(parts, "short")
    found = counts.groupBy(F.shiftright("node", 8).alias("context")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("node").bitwiseAND(255).cast("int"), "n"))).alias("seen"),
        F.sum("n").alias("total"), F.count("*").alias("kinds"), F.count_if(F.col("n") == 1).alias("once"), F.sum("part").alias("covered"))
    new = F.col("kinds") / (F.col("total") + F.col("kinds"))
    if lower is not None:
        found = stored(found.withColumn("letters", _letters(F.col("context"), order)))
        rates = F.broadcast(_escape_rates(found))
        found = found.withColumn("total_step", _step(F.col("total"))).withColumn("kinds_step", _step(F.col("kinds"))).join(
            rates, ["letters", "total_step", "kinds_step"], "left")
        new = (F.coalesce("new", F.lit(0)) + new) / (F.coalesce("events", F.lit(0)) + 1)
    escape = F.log10(new) - F.log10(F.greatest(1 - F.col("covered"), F.lit(1e-12)))
    return stored(found.select("context", "seen", ((1 - new) / F.col("total")).alias("share"), escape.alias("escape")))


def _costs(nodes: DataFrame, contexts: list[DataFrame]) -> DataFrame:
    """Log10 probability (cost) of nodes, whose cost so far is that in a context of two bytes."""
    for order, known in zip(LONG_CONTEXTS, contexts, strict=True):
        times = F.try_element_at("seen", F.col("node").bitwiseAND(255).cast("int"))
        cost = (F.when(F.col("share").isNull(), F.col("cost")).when(times.isNotNull(), F.log10(times * F.col("share")))
                .otherwise(F.col("escape") + F.col("cost")))
        nodes = (nodes.withColumn("context", F.shiftright(_shortened(F.col("node"), order), 8)).join(known, "context", "left")
                 .select("node", cost.alias("cost")))
    return nodes


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows whose n is so large that at most `most` rows have as much."""
    steps = counts.groupBy("n").agg(F.count("*").alias("rows"))
    order = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    least = steps.withColumn("upto", F.sum("rows").over(order)).where(F.col("upto") <= most).agg(F.min("n")).first()[0]
    return counts.where(F.col("n") >= least) if least is not None else counts.limit(0)


class LanguageModel(NamedTuple):
    """What training has counted: bytes in context and words, the most frequent ones of both as sorted arrays, and totals."""

    short: np.ndarray
    contexts: list[DataFrame]
    nodes: np.ndarray
    node_costs: np.ndarray
    words: DataFrame
    head: np.ndarray
    head_counts: np.ndarray
    texts: int
    tokens: int
    kinds: int


def train(docs: DataFrame, most_nodes: int = NODES, most_words: int = HEAD) -> LanguageModel:
    """Learn from the texts of all rows; a null text is empty, and repeated rows count each time.

    Up to most_nodes bytes in context and most_words words, the most frequent
    ones, are looked up within tasks.  These limits change the work, not the scores.
    Without rows, all bytes are equally likely.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found, n = np.unique(hash_words(rows["text"], fold_case=True).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    def count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found, n = np.unique(byte_nodes(*coded_bytes(rows["text"])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["node", "n"])

    texts = docs.select(F.col("text").cast("string"))
    words = stored(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    nodes = stored(texts.mapInArrow(count_bytes, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")))

    cells = nodes.groupBy(_shortened(F.col("node"), 2).alias("cell")).agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << 24)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    counts = counts.reshape(256, 256, 256)
    n_texts = int(counts[:, :, END].sum())

    contexts = [_contexts(nodes, LONG_CONTEXTS[0] - 1, None)]
    for order in LONG_CONTEXTS:
        contexts.append(_contexts(nodes, order, contexts[-1]))
    deepest = contexts[-1].select("context", "share", F.explode("seen").alias("byte", "n"))
    top = most_frequent(deepest, most_nodes).select(
        (F.shiftleft("context", 8) + F.col("byte")).alias("node"), F.log10(F.col("n") * F.col("share")).cast("float").alias("cost")).toArrow()
    by_node = np.argsort(top["node"].to_numpy())

    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = most_frequent(words, most_words).toArrow()
    hashes = head["word"].to_numpy().view(np.uint64)
    by_word = np.argsort(hashes)
    return LanguageModel(short_model(counts), contexts[1:], top["node"].to_numpy()[by_node], top["cost"].to_numpy()[by_node],
                         words, hashes[by_word], head["n"].to_numpy()[by_word], n_texts, totals[0] + n_texts, totals[1] + (n_texts > 0))


def _found(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted keys are in the sorted keys, and their values (0 for others)."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted))
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[places] == wanted
    return known, np.where(known, values[places], 0).astype(np.float64)


def _lists(values: np.ndarray, chosen: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The chosen values of each row; row i has those from bounds[i] to bounds[i + 1]."""
    offsets = np.concatenate([[0], np.cumsum(chosen)])[bounds]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[chosen].view(np.int64)))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of docs (doc_id, text) by both models.

    Returns doc_id, n_tokens (words and one end), n_known (those that training
    has seen), base_score (log10 probability of the tokens by their counts plus
    one) and score (log10 probability of the text by the byte model).  Repeated
    rows are scored each, a null text is an empty one, and other columns are ignored.
    """
    table = docs.sparkSession.sparkContext.broadcast((model.short, model.nodes, model.node_costs, model.head, np.log10(model.head_counts + 1.0)))
    texts_trained = model.texts

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, nodes, costs, head, gains = table.value
        sums = lambda values, bounds: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
        for batch in batches:
            for rows in slices(batch):
                data, starts = coded_bytes(rows["text"])
                keys, places = np.unique(byte_nodes(data, starts), return_inverse=True)
                seen, cost = (found[places] for found in _found(nodes, keys, costs))
                bounds = np.append(starts, len(data))
                words = hash_words(rows["text"], fold_case=True)
                common, gain = _found(head, words.hashes, gains)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["row"], pa.array(np.diff(words.bounds) + 1), pa.array(sums(common, words.bounds) + (texts_trained > 0)),
                     pa.array(sums(gain, words.bounds) + np.log10(texts_trained + 1)), pa.array(sums(cost, bounds)),
                     _lists(words.hashes, ~common, words.bounds), _lists(keys[places], ~seen, bounds)],
                    names=["doc_id", "row", "n_tokens", "known", "gain", "score", "words", "nodes"])

    def add_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = table.value[0].ravel()
        for batch in batches:
            cost = short[batch["node"].to_numpy() & 0xFFFFFF].astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(cost)], names=["node", "cost"])

    scanned = stored(docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, row long, n_tokens long, known long, gain double, score double, words array<long>, nodes array<long>"))
    words = (scanned.select("row", F.explode("words").alias("word")).join(model.words, "word")
             .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_gain")))
    rare = scanned.select("row", F.explode("nodes").alias("node"))
    costs = _costs(rare.select("node").distinct().mapInArrow(add_short, "node long, cost double"), model.contexts)
    nodes = rare.join(costs, "node").groupBy("row").agg(F.sum("cost").alias("more_score"))
    added = lambda name: F.coalesce(name, F.lit(0))
    return scanned.drop("words", "nodes").join(words, "row", "left").join(nodes, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + added("more")).alias("n_known"),
        (F.col("gain") + added("more_gain") - F.col("n_tokens") * float(np.log10(model.tokens + model.kinds + 1))).alias("base_score"),
        (F.col("score") + added("more_score")).alias("score"))

"""Approximate nearest neighbours by a neighbour graph that NN-descent improves.

The first graph comes from comparing vectors within small cells of random
hyperplanes.  Each round then compares the neighbours of each node with one
another, since neighbours of neighbours are likely neighbours.  A query walks
the graph greedily: from the best nodes found so far to their neighbours, until
none is nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.sinks.stored import stored

EDGE = "id long, near long, distance double"


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of a and b, in the last two axes."""
    square = (a ** 2).sum(-1)[..., :, None] + (b ** 2).sum(-1)[..., None, :] - 2 * a @ np.swapaxes(b, -1, -2)
    return np.sqrt(np.maximum(square, 0))


def usable(vector: str) -> Column:
    """Whether a vector is there, has only finite components, and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(edges: DataFrame, k: int) -> DataFrame:
    """The k nearest of each node's edges; a node has a bounded number of them."""
    best = F.slice(F.array_sort(F.collect_set(F.struct("distance", "near"))), 1, k)
    return edges.groupBy("id").agg(best.alias("best")).select("id", F.inline("best")).select("id", "near", "distance")


def _cells(nodes: DataFrame, count: int, trees: int, cell: int, seed: int) -> DataFrame:
    """Deal each node into one cell per tree by the sides of hyperplanes it lies on; large cells are split at random.

    Nodes that fit one cell are not divided.
    """
    bits = int(np.ceil(np.log2(max(1, count / cell))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"])
            planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], trees * bits))
            sides = (vectors @ planes > 0).reshape(len(vectors), trees, bits)
            codes = (sides * (1 << np.arange(bits, dtype=np.int64))).sum(axis=2) * trees + np.arange(trees)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(codes.tolist(), pa.list_(pa.int64()))], names=["id", "vector", "codes"])

    dealt = nodes.mapInArrow(deal, "id long, vector array<float>, codes array<long>").select("id", "vector", F.explode("codes").alias("code"))
    parts = dealt.groupBy("code").agg(F.ceil(F.count("*") / (2 * cell)).alias("parts"))
    return dealt.join(parts, "code").withColumn("part", F.pmod(F.xxhash64("id", "code"), "parts"))


def neighbour_graph(nodes: DataFrame, k: int = 32, trees: int = 6, cell: int = 500, rounds: int = 4, seed: int = 5) -> DataFrame:
    """Approximately the k nearest nodes of each node of nodes (id, vector): id, near and distance.

    Ids must be distinct, and vectors usable and of one length.
    """
    cells = _cells(nodes, nodes.count(), trees, cell, seed)

    def compare(table: pa.Table) -> pa.Table:
        vectors, ids = _matrix(table["vector"]), table["id"].to_numpy()
        far = _distances(vectors, vectors)
        np.fill_diagonal(far, np.inf)
        near = np.argpartition(far, min(k, len(ids) - 1), axis=1)[:, :k] if len(ids) > 1 else np.empty((1, 0), np.int64)
        found = pa.table({"id": np.repeat(ids, near.shape[1]), "near": ids[near].ravel(), "distance": np.take_along_axis(far, near, 1).ravel()})
        return found.filter(pa.array(np.isfinite(found["distance"].to_numpy())))

    edges = stored(_nearest(cells.groupBy("code", "part").applyInArrow(compare, EDGE), k))

    def join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch["ids"]])
            for size in np.unique(sizes[sizes > 1]):
                rows = batch.filter(pa.array(sizes == size))
                ids = rows["ids"].flatten().to_numpy().reshape(-1, size)
                vectors = rows["vectors"].flatten().flatten().to_numpy().astype(np.float64).reshape(len(ids), size, -1)
                for first in range(0, len(ids), 500):
                    some = ids[first:first + 500]
                    far = _distances(vectors[first:first + 500], vectors[first:first + 500])
                    far[:, np.arange(size), np.arange(size)] = np.inf
                    near = np.argsort(far, axis=2)[:, :, :min(6, size - 1)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(some.ravel(), near.shape[2])), pa.array(some[np.arange(len(some))[:, None, None], near].ravel()),
                         pa.array(np.take_along_axis(far, near, 2).ravel())], names=["id", "near", "distance"])

    for _ in range(rounds):
        # who names a node as near is a neighbour too; the nearest k of both kinds meet
        both = _nearest(edges.union(edges.select("near", "id", "distance")), k)
        meeting = (both.join(nodes.withColumnRenamed("id", "near"), "near").groupBy("id")
                   .agg(F.collect_list("near").alias("ids"), F.collect_list("vector").alias("vectors")))
        edges = stored(_nearest(edges.union(meeting.mapInArrow(join_locally, EDGE)), k))
    return edges


def search_graph(edges: DataFrame, nodes: DataFrame, queries: DataFrame, beam: int = 160, step: int = 40) -> DataFrame:
    """Walk from each query (query, start, target vector) to the beam nearest nodes: query, near and distance."""
    graph = edges.groupBy("id").agg(F.collect_list("near").alias("around")).withColumnRenamed("id", "near")
    vectors = nodes.select(F.col("id").alias("near"), "vector")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = np.sqrt(((_matrix(batch["vector"]) - _matrix(batch["target"])) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([batch["query"], batch["near"], pa.array(far), pa.array(np.zeros(len(far), bool))],
                                                 names=["query", "near", "distance", "seen"])

    row = "query long, near long, distance double, seen boolean"
    targets = queries.select("query", "target")
    best = Window.partitionBy("query").orderBy("distance", "near")
    found = stored(queries.select("query", F.col("start").alias("near"), "target").join(vectors, "near").mapInArrow(measure, row))
    while True:
        ranked = found.withColumn("open", F.sum(F.when(~F.col("seen"), 1).otherwise(0)).over(best.rowsBetween(Window.unboundedPreceding, 0)))
        chosen = ~F.col("seen") & (F.col("open") <= step)
        reached = (ranked.where(chosen).join(graph, "near").select("query", F.explode("around").alias("near")).distinct()
                   .join(found.select("query", "near"), ["query", "near"], "left_anti"))
        new = reached.join(vectors, "near").join(targets, "query").mapInArrow(measure, row)
        walked = ranked.select("query", "near", "distance", (F.col("seen") | chosen).alias("seen"))
        found = stored(walked.union(new).withColumn("place", F.row_number().over(best)).where(F.col("place") <= beam).drop("place"))
        if found.where(~F.col("seen")).isEmpty():
            return found.drop("seen")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, **options) -> DataFrame:
    """The k nearest rows of vectors (id, vector) to each row that the condition queries picks, itself left out.

    Returns query, rank (from 1), id and distance, with ties to the smaller id.
    Rows whose vector is null, zero or holds a null or infinite component take
    no part, nor do those of another length than most.  Equal vectors are one
    node of the graph, which stands for the k + 1 smallest of their ids; more
    of them can't be in an answer.
    """
    good = vectors.where(usable("vector")).withColumn("size", F.size("vector"))
    size = good.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    good = good.where(F.col("size") == (size[0] if size else 0)).select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<float>").alias("vector"), queries.alias("asks"))
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = F.min("id").over(Window.partitionBy("vector"))
    known = stored(good.withColumn("place", order).withColumn("node", first))
    nodes = stored(known.where("place = 1").select("id", "vector"))
    edges = neighbour_graph(nodes, **options)
    # A query is a row itself, so its walk starts at its own place in the graph.
    asking = known.where("asks")
    walks = search_graph(edges, nodes, asking.where("asks").groupBy("node").agg(F.first("vector").alias("target")).select(
        F.col("node").alias("query"), F.col("node").alias("start"), "target"))
    copies = known.where(F.col("place") <= k + 1).select(F.col("node").alias("near"), "id")
    answers = (asking.select(F.col("id").alias("query_id"), F.col("node").alias("query"))
               .join(walks, "query").join(copies, "near").where("id <> query_id"))
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))).where(F.col("rank") <= k)
    return ranked.select(F.col("query_id").alias("query"), "rank", "id", "distance")

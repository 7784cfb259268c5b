"""Registered corpus jobs: each reads whole tables below a folder and reports what its operator made of them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.audit import audit_filters, text_failures
from shoptide.llm.chat import parse_turns, reply_examples, trainable_text
from shoptide.llm.linededup import drop_repeated_lines
from shoptide.llm.mixing import plan_mix
from shoptide.llm.neardup import group_near_duplicates
from shoptide.llm.neighbours import nearest_neighbours
from shoptide.llm.packing import pack
from shoptide.llm.periods import collapse_runs
from shoptide.llm.personal import find_personal_data
from shoptide.llm.prediction import score, train
from shoptide.llm.quality import judge_texts, train_line_model
from shoptide.sinks.stored import shared_folder, stored
from shoptide.llm.toxicity import score_toxicity, train_toxicity
from shoptide.llm.warc import find_captures, payload_digests, read_records, write_archive, write_index
from shoptide.sources.tables import read_table


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations reply by reply, read the examples back and digest what they hold.

    One row per conversation: digests of all its turns and of the text under
    the loss mask, and the characters written over all its examples.
    """
    transcript = F.array_join(F.transform(parse_turns(F.col("text")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = reply_examples(turns).select(
        "conv_id", "example", F.char_length("text").alias("chars"),
        F.when(F.col("loss_chars") > 0, trainable_text()).otherwise("").alias("reply"),
        F.when(F.col("whole"), F.struct(F.size(parse_turns(F.col("text"))).cast("long").alias("n"),
                                        F.sha2(transcript, 256).alias("sha"))).alias("all"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r.reply), "")
    found = read.groupBy("conv_id").agg(
        F.max("all").alias("all"), replies.alias("loss"), F.sum("chars").alias("formatted_chars"),
        F.sum(F.char_length("reply")).alias("loss_chars"))
    return found.select("conv_id", F.col("all.n").alias("n_turns"), F.col("all.sha").alias("turns_sha256"),
                        F.col("loss_chars").cast("long"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document's tokens lies in sequences of 2048, with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer_file())
    return pieces.select("doc_id", "start", F.col("n_tokens").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with its source's size and target."""
    sizes, taken = plan_mix(read_table(spark, folder, "documents", ["doc_id", "text", "source"]))
    parts = taken.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sizes.join(parts, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-based quality rule for every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    model = train_line_model(docs, read_table(spark, folder, "labels", ["doc_id", "quality"]))
    return judge_texts(docs, model)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, find it again through the capture index and report what its record holds.

    A revisit is resolved to the response it names, whose payload is measured.
    """
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    root = shared_folder(spark)
    directory = write_index(write_archive(pages, root), root)
    records = read_records(find_captures(pages, directory, root), root).select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digests("payload").alias("payload_digest"))
    records = stored(records)
    responses = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(responses, "refers_to")
    return records.where("record_type = 'response'").unionByName(revisits).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out)
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well models of six sevenths of the documents predict each document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train(docs.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles, directly or over others, and the one to keep."""
    groups = group_near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]), size=3, similarity=0.85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat another line of the corpus, exactly or nearly."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "n_chars"])
    return drop_repeated_lines(docs)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows to every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"]).toDF("id", "vector")
    found = nearest_neighbours(vectors, F.col("id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: how many, the most often repeated one, and digests of all runs and of what is left.

    Among runs repeated equally often, the first and then the one of the
    shortest period counts.  A document without runs has none, and nulls for it.
    """
    best = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
                       lambda top, run: F.when(top.isNull() | (run.length * top.period > top.length * run.period), run).otherwise(top))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    found = collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what has its plain form, and all spans as text."""
    spans = find_personal_data(read_table(spark, folder, "documents", ["doc_id", "text"]))
    plain = F.filter("spans", lambda span: span.plain)
    written = lambda chosen: F.array_join(F.transform(chosen, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda span: span.plain & (span.kind == kind))).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in every order they could run in, and each one's share of all removals."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    found = text_failures(docs).join(labels, "doc_id", "left").select(
        F.coalesce("source", F.lit("")).alias("part"), "failed", "good", "toxic")
    return audit_filters(found, "ABCDE", ("good", "toxic"))

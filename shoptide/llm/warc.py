"""Web archive files with a two-level capture index.

Pages are written as WARC records, one gzip member each.  The index holds one
line per record under the page's address with its host reversed, sorted and cut
into compressed blocks.  A directory with one entry per block is small enough
to search in memory: a lookup finds its block there by binary search, reads that
range of the index file, and then reads the record's range of the archive.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoptide.sinks.stored import stored

BLOCK_LINES = 1000
LEVEL = 1


def url_key(url: str | None) -> str:
    """An address with its host's parts reversed, so that a domain's pages sort together."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # malformed hosts and ports
        return url
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.pandas_udf(StringType())
def payload_digests(payloads: pd.Series) -> pd.Series:
    """The SHA-1 of each payload in base 32, as archives write it."""
    return payloads.map(payload_digest)


@F.pandas_udf(StringType())
def url_keys(urls: pd.Series) -> pd.Series:
    return urls.map(url_key)


def _record(page_id: int, url: str | None, digest: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit names the record that has its payload."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(c if c >= " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head = "\r\n".join([*lines, f"Content-Length: {len(payload)}", "", ""]).encode()
    packer = zlib.compressobj(LEVEL, wbits=31)
    return packer.compress(head + payload + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def _page(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:"):-1]) if urn else None


def _opened(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root if "://" in root else f"file://{root}")


def write_archive(pages: DataFrame, root: str, least_payload: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) as archive files below root, a folder that all executors share.

    Of pages with equal payloads of at least least_payload bytes, the one with
    the smallest page_id is a response and the others are revisits of it.  A
    null html is an empty payload and a null url has the empty key.  Returns
    one row per record: key, page_id, file, start and length.  Files are named
    by attempt, so what a lost or repeated task has written is never read.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("sha", F.unhex(F.sha1("payload")))
    first = (known.where(F.octet_length("payload") >= least_payload).groupBy("sha")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Only repeated payloads need the join's result, but each page needs to learn whether it is one.
    marked = known.join(first, "sha", "left").select(
        "page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = _opened(root)
        files.create_dir(folder, recursive=True)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for page_id, url, body, refers_to in batch.itertuples(index=False):
                out = out or files.open_output_stream(f"{folder}/{name}", compression=None)
                member = _record(page_id, url, payload_digest(body), body, int(refers_to) if refers_to else None)
                out.write(member)
                rows.append((url_key(url), page_id, name, at, len(member)))
                at += len(member)
            yield pd.DataFrame(rows, columns=["key", "page_id", "file", "start", "length"])
        if out:
            out.close()

    return stored(marked.mapInPandas(write, "key string, page_id long, file string, start long, length long"))


def write_index(records: DataFrame, root: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sort record rows by key into compressed blocks below root; returns the directory, a row per block."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = _opened(root)
        files.create_dir(folder, recursive=True)
        name, at, out, lines, entries = f"{uuid.uuid4().hex}.cdx", 0, None, [], []

        def close_block() -> None:
            nonlocal at, out, lines
            if lines:
                out = out or files.open_output_stream(f"{folder}/{name}", compression=None)
                block = zlib.compress("\n".join(map(json.dumps, lines)).encode(), LEVEL)
                out.write(block)
                entries.append((lines[0][0], lines[0][1], lines[-1][0], lines[-1][1], name, at, len(block)))
                at, lines = at + len(block), []

        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                lines.append(row)
                if len(lines) == block_lines:
                    close_block()
        close_block()
        if out:
            out.close()
        yield pd.DataFrame(entries, columns=["first_key", "first_page", "last_key", "last_page", "index_file", "start", "length"])

    ordered = records.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInPandas(
        write, "first_key string, first_page long, last_key string, last_page long, index_file string, start long, length long"))


def find_captures(wanted: DataFrame, directory: DataFrame, root: str) -> DataFrame:
    """Look up wanted (url, page_id) in the index; returns page_id, file, start and length of each record found.

    Wanted rows are sorted like the index and meet only the directory's part
    for their range: each range of keys goes to one task together with the
    blocks that overlap it, and the task searches those entries.
    """
    # One bound per index file: as many as the tasks that wrote the index.
    bounds = sorted((r.k, r.p, r.index_file) for r in directory.groupBy("index_file").agg(
        F.min(F.struct(F.col("first_key").alias("k"), F.col("first_page").alias("p"))).alias("f")).select("f.*", "index_file").collect())
    if not bounds:
        return wanted.sparkSession.createDataFrame([], "page_id long, file string, start long, length long")
    firsts = [b[:2] for b in bounds]

    @F.pandas_udf("string")
    def index_file(keys: pd.Series, pages: pd.Series) -> pd.Series:
        return pd.Series([bounds[max(0, bisect_left(firsts, (k, p + 1)) - 1)][2] for k, p in zip(keys, pages, strict=True)], dtype=object)

    keyed = wanted.select(url_keys("url").alias("key"), F.col("page_id").cast("long"))
    asked = keyed.withColumn("index_file", index_file("key", "page_id"))

    def search(name: tuple, asked: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        files, folder = _opened(root)
        blocks = blocks.sort_values("start")
        lasts = list(zip(blocks["last_key"], blocks["last_page"], strict=True))
        found, at, lines = [], -1, {}
        if not len(asked) or not len(blocks):
            return pd.DataFrame(columns=["page_id", "file", "start", "length"])
        with files.open_input_file(f"{folder}/{name[0]}") as index:
            for capture in sorted(zip(asked["key"], asked["page_id"], strict=True)):
                place = bisect_left(lasts, capture)
                if place == len(lasts):
                    continue
                if place != at:
                    at, block = place, blocks.iloc[place]
                    text = zlib.decompress(index.read_at(int(block["length"]), int(block["start"]))).decode()
                    lines = {(k, p): rest for k, p, *rest in map(json.loads, text.split("\n"))}
                if capture in lines:
                    found.append((capture[1], *lines[capture]))
        return pd.DataFrame(found, columns=["page_id", "file", "start", "length"])

    return asked.groupBy("index_file").cogroup(directory.groupBy("index_file")).applyInPandas(
        search, "page_id long, file string, start long, length long")


def read_records(captures: DataFrame, root: str) -> DataFrame:
    """Read each capture's range of its archive file: page_id, record_type, refers_to, digest and payload."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = _opened(root)
        name, archive = None, None
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                for row in batch.iloc[first:first + 500].itertuples(index=False):
                    if row.file != name:
                        if archive:
                            archive.close()
                        name, archive = row.file, files.open_input_file(f"{folder}/{row.file}")
                    headers, payload = parse_record(archive.read_at(row.length, row.start))
                    refers_to = _page(headers.get("WARC-Refers-To"))
                    # as text, since pandas would round large ids in a column with gaps
                    rows.append((_page(headers["WARC-Record-ID"]), headers["WARC-Type"], None if refers_to is None else str(refers_to),
                                 headers["WARC-Payload-Digest"].removeprefix("sha1:"), payload))
                yield pd.DataFrame(rows, columns=["page_id", "record_type", "refers_to", "digest", "payload"])
        if archive:
            archive.close()

    return captures.repartitionByRange("file", "start").sortWithinPartitions("file", "start").mapInPandas(
        read, "page_id long, record_type string, refers_to string, digest string, payload binary").withColumn("refers_to", F.col("refers_to").cast("long"))

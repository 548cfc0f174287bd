"""Write web pages as WARC archives and merge their index into capture histories.

Spark writes the archives: each task's files hold one record after the other,
whole files compressed with gzip.  Pages with equal content are stored once, as
the response with the largest page id; the others become revisit records that
refer to it.

Reading an archive gives its index lines, a run sorted by URL key, capture time
and page id.  To merge the runs, Spark deals key ranges to tasks, and each task
merges its parts of the runs with a loser tree.  The ranges include time and id,
so a URL with very many captures spreads over several tasks.

A null page has an empty payload.  A page without a URL is filed under
``urn:page:<page_id>``; line breaks in URLs are removed.

Every row has a record of its own, also if its page id is null or repeated.  Of
equal contents under one page id, the one with the last URL is the response.  A
null page id is written as ``unknown`` and is null again in the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.llm.frames import beside, stored
from kandela.workspace import run_dir

_END = "\r\n"
INDEX = ("url_key string, captured string, page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
         "refers_to long, archive string, record_start long, record_bytes long")
INDEX_COLUMNS = [part.split()[0] for part in INDEX.split(", ")]


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, forty bits at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _records(rows: DataFrame, kind: str, record_id: Column, time: str, body: Column, refers: Column) -> DataFrame:
    """WARC records of rows with ``uri``, ``digest`` and the payload's ``bytes``."""
    http = F.concat(F.lit(_END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])), F.col("bytes"), F.lit(_END * 2))
    record = F.concat(
        F.lit(f"WARC/1.0{_END}WARC-Type: {kind}{_END}WARC-Record-ID: <"), record_id, F.lit(">" + _END + "WARC-Target-URI: "), F.col("uri"),
        F.lit(f"{_END}WARC-Date: {time}{_END}"), refers, F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit(f"{_END}Content-Type: application/http; msgtype=response{_END}Content-Length: "), F.octet_length("block"), F.lit(_END * 2), F.col("block"))
    return rows.withColumn("block", F.concat(http, body)).select(record.alias("value"))


def _urn(page_id: str) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("unknown")))


def write_archives(pages: DataFrame, path: str, captured: datetime, records_per_file: int = 5_000) -> None:
    """Write one record for each row of ``page_id``, ``url`` and ``html``."""
    time = captured.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    uri = F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), _urn("page_id"))
    rows = pages.select("page_id", uri.alias("uri"), payload.alias("payload"), sha1_base32(payload.cast("binary")).alias("digest"),
                        F.octet_length(payload).alias("bytes"))
    digests = stored(rows.drop("payload"), "archive-digests")
    originals = (digests.groupBy("digest").agg(F.max(F.struct("page_id", "uri")).alias("original"), F.count(F.lit(1)).alias("captures"))
                 .where("captures > 1").drop("captures"))
    # Rows equal in all of these are interchangeable, so their number is enough.
    copies = digests.groupBy("page_id", "uri", "digest", "bytes").agg(F.count(F.lit(1)).alias("copies"))
    shared = stored(copies.join(originals, "digest").withColumn("first", F.struct("page_id", "uri").eqNullSafe(F.col("original"))), "archive-shared")

    def among(keys: DataFrame, how: str) -> DataFrame:
        keys = beside(keys.select(F.col("page_id").alias("id"), F.col("uri").alias("at"), F.col("digest").alias("of")), 200)
        same = F.col("page_id").eqNullSafe(F.col("id")) & (F.col("uri") == F.col("at")) & (F.col("digest") == F.col("of"))
        return rows.join(keys, same, how)

    responses = among(shared.where("not first or copies > 1"), "left_anti")
    repeated = shared.where("first and copies > 1")
    if not repeated.isEmpty():
        responses = responses.unionByName(among(repeated, "left_semi").dropDuplicates(["digest"]))
    # One response holds each payload, so its digest makes the record's id unique.
    response_id = F.concat(_urn("page_id"), F.lit(":"), F.col("digest"))
    revisits = shared.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).where("not first or copy > 1")
    revisit_id = F.concat(_urn("page_id"), F.lit(":"), F.sha1(F.concat("digest", "uri")), F.lit(":"), F.col("copy"))
    refers = F.concat(F.lit("WARC-Refers-To: <"), _urn("original.page_id"), F.lit(":"), F.col("digest"), F.lit(f">{_END}WARC-Refers-To-Target-URI: "),
                      F.col("original.uri"), F.lit(f"{_END}WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest{_END}"))
    records = _records(responses, "response", response_id, time, F.col("payload"), F.lit(""))
    (records.unionAll(_records(revisits, "revisit", revisit_id, time, F.lit(""), refers)).write
     .option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def url_key(url: str) -> str:
    """The URL with its host reversed, for sorting by domain: ``org,example)/path?query``."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    if not host:
        return url.lower()
    host = re.sub(r"^www\d*\.", "", host)
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.strip().decode()
    return found


def _page(record_id: str) -> int | None:
    page = record_id.strip("<>").split(":")[2]
    return None if page == "unknown" else int(page)


def _place(line: tuple) -> tuple:
    """Where an index line sorts; lines without a page id come first, as Spark orders them."""
    return (*line[:2], line[2] is not None, line[2] or 0)


def read_records(stream: io.BufferedIOBase, archive: str) -> Iterator[tuple]:
    """The index line of every record; a response's digest and size are taken from its payload."""
    start = 0
    while stream.readline():
        warc = _headers(stream)
        at = stream.tell()
        length = int(warc["content-length"])
        http = _headers(stream)
        payload = stream.read(at + length - stream.tell())
        refers = warc.get("warc-refers-to")
        if refers is None:
            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        else:
            digest, size = warc["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"])
        uri = warc["warc-target-uri"]
        yield (url_key(uri), warc["warc-date"], _page(warc["warc-record-id"]), uri, warc["warc-type"], digest, size,
               _page(refers) if refers else None, archive, start, at + length - start)
        stream.read(len(_END * 2))
        start = stream.tell()


def _lines(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64() if " long" in part else pa.string() for part in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], INDEX_COLUMNS)


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The index lines of each archive below ``path``, sorted within the archive."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as packed, io.BufferedReader(packed) as stream:
                    if rows := sorted(read_records(stream, name.as_py()), key=_place):
                        yield _lines(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, INDEX)


class LoserTree:
    """Merges sorted iterators: each inner node keeps the loser of its match, so a new leader needs one path of matches."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * len(runs)
        self.leader = -1
        for run in range(len(runs)):
            self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None
        return self.heads[a] <= self.heads[b]

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node > 0:
            other = self.losers[node]
            if other < 0:
                # The first to arrive waits for the other half of the tree.
                self.losers[node] = run
                return
            if not self._beats(run, other):
                self.losers[node], run = run, other
            node //= 2
        self.leader = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.leader] is not None:
            yield self.heads[self.leader]
            self.heads[self.leader] = next(self.runs[self.leader], None)
            self._play(self.leader)


def merge_runs(runs: DataFrame) -> DataFrame:
    """All index lines in the global order of URL key, capture time and page id."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        at = INDEX_COLUMNS.index("archive")
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                parts.setdefault(row[at], []).append(row)
        # A shuffle may hand over the blocks of a run in any order.
        keyed = [iter(sorted(((*_place(r), run, i), r) for i, r in enumerate(part))) for run, part in enumerate(parts.values())]
        held = []
        for _, row in LoserTree(keyed):
            held.append(row)
            if len(held) == 10_000:
                yield _lines(held)
                held = []
        if held:
            yield _lines(held)

    return runs.repartitionByRange("url_key", "captured", "page_id").mapInArrow(merge, INDEX)


def capture_index(pages: DataFrame, captured: datetime | None = None) -> DataFrame:
    """Archive the pages in the shared folder and return the merged index of the archives."""
    spark = pages.sparkSession
    path = run_dir(spark, "archives")
    write_archives(pages, path, captured or datetime.now(UTC))
    return merge_runs(stored(capture_runs(spark, path), "archive-runs"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive holds it, in the order of the capture index."""
    index = capture_index(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")

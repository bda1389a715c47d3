"""WARC archives of web pages, and one merged index of their captures.

``write_archives`` stores each page as a record; pages with equal payloads
refer to the one with the smallest id instead of repeating it.  ``read_captures``
reads archives back and checks every payload.  Each task sorts what it read into
a run, and ``merge_index`` merges the runs with a loser tree into one index,
globally ordered by URL key and time, so that a URL's captures form a history.

A WARC record ends with two line breaks.  Spark's text writer and reader take
these as the separator of rows, so archives lie wherever Spark can write, and the
reader puts records together again by their stated lengths.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.text_blocks import prepare
from loglens.session import shared_dir
from loglens.sources.tables import read_table

BREAK = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_CAPTURE = {"url_key": pa.string(), "captured_at": pa.string(), "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(),
            "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64()}
_SCHEMA = ("url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long")


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a string in upper-case base32, as WARC digests are written."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(text), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files under ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is a response and the others are revisits of it.  A null html
    is an empty payload.  Line breaks in a URL are percent-encoded.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("size"), base32_sha1(payload).alias("digest"))
    firsts = rows.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    rows = rows.join(firsts, ["digest", "size"], "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.col("page_id").isNull() & F.col("first").isNotNull())
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(_HTTP + "\r\nContent-Length: "), "size", F.lit(BREAK), "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"), F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "),
        F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest", F.lit("\r\nPayload-Length: "), "size",
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            name("first"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit(BREAK), "block")
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """Sort key of a URL: its host's labels from the last to the first, then the rest, in lower case."""
    host, rest = re.match(r"(?:[^:/?#]*://)?([^/?#]*)(.*)", url, re.S).groups()
    return f"{','.join(reversed(host.lower().split('.')))}){rest.lower()}"


def records(pieces: Iterator[str]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a row of texts that were separated by two line breaks."""
    held, need, fields = bytearray(), 0, None
    for piece in pieces:
        held += piece.encode() + BREAK.encode()
        while True:
            if fields is None:
                start = len(held) - len(held.lstrip(b"\r\n"))
                end = held.find(BREAK.encode(), start)
                if end < 0:
                    break
                lines = held[start:end].decode().split("\r\n")
                if not lines[0].startswith("WARC/"):
                    raise ValueError(f"no WARC record: {lines[0][:80]!r}")
                fields = dict(line.split(": ", 1) for line in lines[1:])
                need = int(fields["Content-Length"])
                del held[:end + 4]
            if len(held) < need:
                break
            yield fields, bytes(held[:need])
            del held[:need]
            fields = None
    if fields is not None or held.strip(b"\r\n"):
        raise ValueError("the last record is cut short")


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for fields, block in records(x for batch in batches for x in batch.column("value").to_pylist()):
            size, digest = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if fields["WARC-Type"] == "response":
                payload = block.partition(BREAK.encode())[2]
                size, stated = len(payload), digest
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if digest != stated:
                    raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
            url = fields["WARC-Target-URI"]
            yield (url_key(url), fields["WARC-Date"], _page(fields["WARC-Record-ID"]), url, fields["WARC-Type"], size, digest,
                   _page(fields.get("WARC-Refers-To")))

    held: list[tuple] = []
    for row in rows():
        held.append(row)
        if len(held) == 20_000:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _CAPTURE.values())], list(_CAPTURE))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all archives under ``path``, in the order of their files; wrong digests raise an error."""
    return prepare(spark.read.option("lineSep", BREAK).text(path)).mapInArrow(_captures, _SCHEMA)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level for each row that leaves."""
    end = (2,)
    runs = [r for r in runs if r]
    leaves = 1 << max(0, (len(runs) - 1).bit_length())
    at = [0] * leaves
    heads = [(1, *r[0]) for r in runs] + [end] * (leaves - len(runs))
    # Play all matches once; each inner node keeps its loser.
    losers, winners = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    winner = winners[1] if leaves > 1 else 0
    while heads[winner] != end:
        yield heads[winner][1:]
        at[winner] += 1
        own = runs[winner]
        heads[winner] = (1, *own[at[winner]]) if at[winner] < len(own) else end
        node = (winner + leaves) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    runs: dict[int, list[tuple]] = {}
    columns = [table.column(c).to_pylist() for c in ("run", "url_key", "captured_at", "page_id")]
    for i, (run, key, time, page) in enumerate(zip(*columns)):
        runs.setdefault(run, []).append((key, time, -1 if page is None else page, i))
    order = pa.array([row[-1] for row in merge_runs(list(runs.values()))], pa.int64())
    yield from table.drop_columns(["run"]).take(order).combine_chunks().to_batches(max_chunksize=10_000)


def merge_index(captures: DataFrame) -> DataFrame:
    """All ``captures`` ordered by URL key, time and page.

    Each task's captures are a run.  Ranges of the order are dealt to tasks, where
    the parts of all runs are merged; a frequent URL is divided by time and page.
    """
    order = ["url_key", "captured_at", "page_id"]
    runs = captures.withColumn("run", F.spark_partition_id())
    return runs.repartitionByRange(*order).sortWithinPartitions("run", *order).mapInArrow(_merge, _SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table, read the archives back and return their merged index."""
    path = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages", spread=False), path)
    return merge_index(read_captures(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")

"""Web pages as WARC archives, and archives back to pages.

Long records are written as segments and bodies in chunked transfer framing; the reader puts
segments together by their origin and checks the total length. It also reads archives of other
writers: any record ids, other record types between the pages, and bodies of plain length.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcount.llm.storage import stored

SEGMENT_BYTES, CHUNK_BYTES, RECORDS_PER_FILE = 16_384, 4_096, 4_000
#: Records that a task holds at a time.
BATCH = 256
END = "\r\n\r\n"
RECORDS = "record_id string, page_id long, record_type string, refers_to string, url string, payload_digest string, segment int, total_length long, block binary"
#: Types of records that stand for a page; a resource is a payload without an HTTP head.
PAGE_TYPES = ["response", "resource", "revisit"]


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def new_name() -> str:
    return f"<urn:uuid:{uuid.uuid4()}>"


def name_of(sha1: str) -> str:
    """The id of the record that holds a payload to which others refer."""
    return f"<urn:uuid:{uuid.UUID(hex=sha1[:32])}>"


def cut(text: bytes, size: int) -> list[bytes]:
    """Parts of ``size`` bytes, shorter where a letter would be cut."""
    parts, at = [], 0
    while at < len(text):
        end = min(at + size, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(text[at:end])
        at = end
    return parts


def page_records(page_id: int | None, url: str | None, html: str | None, sha1: str, role: str) -> Iterator[str]:
    """The page's records without the closing empty lines: one, or one for each segment.

    ``role`` is ``single``, ``original`` (others refer to it) or ``revisit``.
    """
    date = "WARC-Date: 1970-01-01T00:00:00Z"
    name = name_of(sha1) if role == "original" else new_name()
    address = "".join(" " if c in "\r\n" else c for c in url or "")
    about = [f"WARC-Target-URI: {address}", date, f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if page_id is not None:
        about.append(f"Page-ID: {page_id}")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if role == "revisit":
        parts = [http]
        kind = ["WARC-Type: revisit", f"WARC-Refers-To: {name_of(sha1)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    else:
        body = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in cut((html or "").encode(), CHUNK_BYTES)) + b"0\r\n\r\n"
        parts = cut(http + body, SEGMENT_BYTES)
        kind = ["WARC-Type: response"]
    for number, part in enumerate(parts, 1):
        if number == 1:
            lines = [*kind, *about, f"WARC-Record-ID: {name}"]
        else:
            lines = ["WARC-Type: continuation", date, f"WARC-Record-ID: {new_name()}", f"WARC-Segment-Origin-ID: {name}"]
        if len(parts) > 1:
            lines.append(f"WARC-Segment-Number: {number}")
            if number == len(parts):
                lines.append(f"WARC-Segment-Total-Length: {sum(map(len, parts))}")
        yield "\r\n".join(["WARC/1.1", *lines, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(part)}"]) + END + part.decode()


def in_batches(rows: Iterator, columns: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of at most ``BATCH`` rows."""
    while batch := list(itertools.islice(rows, BATCH)):
        yield pd.DataFrame(batch, columns=columns, dtype=object)


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``page_id, url, html``; a null html is empty.

    Of rows with the same payload of at least ``least_bytes``, one with the largest ``page_id`` is
    stored and the others are revisits of it, repeated rows too. A row without ``page_id`` is
    written without one. Other columns are not read.

    Revisits are made from small rows that hold no html.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    rows = stored(pages.where(size >= least_bytes).groupBy("sha1", "page_id", "url").agg(F.count("*").alias("times")))
    newest = F.max(F.struct("page_id", "url", "times")).alias("newest")
    shared = stored(rows.groupBy("sha1").agg(newest, F.sum("times").alias("n")).where("n > 1").select("sha1", "newest"))
    is_newest = F.col("page_id").eqNullSafe(F.col("newest.page_id")) & F.col("url").eqNullSafe(F.col("newest.url"))

    columns = ["page_id", "url", "html", "sha1"]
    role = F.when(F.col("newest").isNull(), "single").otherwise("original").alias("role")
    matched = pages.join(shared, "sha1", "left")
    once = matched.where(F.col("newest").isNull() | is_newest & (F.col("newest.times") == 1))
    repeated = pages.join(shared.where("newest.times > 1"), "sha1").where(is_newest).dropDuplicates(["sha1"])
    stays = once.unionByName(repeated).select(*columns, role, F.lit(1).alias("times"))
    again = rows.join(shared, "sha1").withColumn("times", F.col("times") - is_newest.cast("int")).where("times > 0")
    again = again.select("page_id", "url", F.lit(None).cast("string").alias("html"), "sha1", F.lit("revisit").alias("role"), "times")

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.astype(object).itertuples(index=False))
        made = ((r,) for p, u, h, d, role, times in rows for _ in range(times) for r in page_records(None if pd.isna(p) else int(p), u, h, d, role))
        return in_batches(made, ["value"])

    out = stays.unionByName(again).withColumn("page_id", F.col("page_id").cast("string")).mapInPandas(records, "value string")
    out.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression="gzip")


def parse_records(archive: BinaryIO) -> Iterator[tuple]:
    """The records of an archive, as rows of ``RECORDS``. A cut archive is an error."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        head = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode(errors="replace").partition(":")
            head[name.strip().lower()] = value.strip()
        length = int(head["content-length"])
        block = archive.read(length)
        if len(block) < length or archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head.get('warc-record-id')} does not end where it says")
        total, page = head.get("warc-segment-total-length"), head.get("page-id")
        yield (
            head.get("warc-segment-origin-id", head["warc-record-id"]), page and int(page), head["warc-type"], head.get("warc-refers-to"), head.get("warc-target-uri"),
            head.get("warc-payload-digest", "").removeprefix("sha1:") or None, int(head.get("warc-segment-number", 0)), total and int(total), block,
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``, compressed or not."""

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for frame in frames:
            for content in frame["content"]:
                archive = io.BytesIO(content)
                for out in in_batches(parse_records(gzip.open(archive) if content[:2] == b"\x1f\x8b" else archive), columns):
                    yield out.astype({"page_id": "Int64", "total_length": "Int64", "segment": "int32"})

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(records, RECORDS)


def http_payload(response: bytes) -> bytes:
    """The body of an HTTP response without its chunked framing. Compressed bodies stay so."""
    head, _, body = response.partition(b"\r\n\r\n")
    fields = dict(line.lower().replace(b" ", b"").split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    if not fields.get(b"transfer-encoding", b"").endswith(b"chunked"):
        return body
    at, parts = 0, []
    while size := int(body[at : (line := body.index(b"\r\n", at))].split(b";")[0], 16):
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2
    return b"".join(parts)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of the archives: ``record_id, page_id, record_type, refers_to, url, payload_digest``
    as stated (``page_id`` is null where an archive names none), and ``payload`` (null for revisits).

    Records of other types are left out. Only segmented records are shuffled; a missing segment or
    a wrong total length is an error.
    """
    records = read_records(spark, folder)
    head = ["page_id", "record_type", "refers_to", "url", "payload_digest"]
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    first = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in head]
    joined = records.where("segment > 0").groupBy("record_id").agg(*first, F.max("total_length").alias("total"), parts.alias("parts"))
    block = F.aggregate(F.col("parts.block"), F.lit(b""), lambda a, b: F.concat(a, b))
    whole = (F.octet_length("block") == F.col("total")) & (F.col("parts")[F.size("parts") - 1]["segment"] == F.size("parts"))
    checked = F.when(F.coalesce(whole, F.lit(False)), F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments missing of record "), F.col("record_id"))).cast("binary"))
    joined = joined.withColumn("block", block).select("record_id", *head, checked.alias("block"))

    @F.pandas_udf("binary")
    def payload(kinds: pd.Series, blocks: pd.Series) -> pd.Series:
        bodies = {"response": http_payload, "resource": bytes, "revisit": lambda _: None}
        return pd.Series([bodies[k](b) for k, b in zip(kinds, blocks)], dtype=object)

    either = records.where("segment = 0").select("record_id", *head, "block").unionByName(joined).where(F.col("record_type").isin(PAGE_TYPES))
    return either.select("record_id", *head, payload("record_type", "block").alias("payload"))


def payload_digests(pages: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of pages that were read.

    A revisit has the size and digest of the payload that it refers to, and that page's
    ``page_id`` as ``refers_to``; both are null if the archives lack that page.
    """

    @F.pandas_udf("bytes long, digest string")
    def measured(payloads: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"bytes": [len(p or b"") for p in payloads], "digest": [sha1_base32(p or b"") for p in payloads]})

    kept = pages.where("record_type <> 'revisit'").select("record_id", "page_id", "record_type", measured("payload").alias("m"))
    kept = stored(kept.select("record_id", "page_id", F.col("m.bytes").alias("payload_bytes"), F.col("m.digest").alias("payload_digest"), "record_type"))
    target = kept.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"), "payload_bytes", "payload_digest")
    again = pages.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(target, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return kept.select(*columns, F.lit(None).cast("long").alias("refers_to")).unionByName(again.select(*columns, F.col("original").alias("refers_to")))

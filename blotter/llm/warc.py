"""Web archives (WARC 1.1): writing pages as records and putting them together again."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.store import prepare_workers
from blotter.sources.tables import read_table
from blotter.sources.workspace import new_work_path

VERSION = b"WARC/1.1\r\n"
#: Payloads from this size on are stored once.
STORED_ONCE_FROM = 1000
#: Bytes of a record block after which it continues in another record, and of a transfer chunk.
SEGMENT, CHUNK = 65536, 8192
DATE = "2024-01-01T00:00:00Z"
RECORD = "origin string, segment int, total_length long, page_id long, record_type string, refers_to long, digest string, block binary"


def chunked(payload: bytes) -> bytes:
    """`payload` in chunked transfer framing.

    A chunk ends within every version line the payload holds, so that such a
    line in an archive always begins a record.
    """
    pieces = payload.split(VERSION)
    pieces = [VERSION[5:] * (i > 0) + p + VERSION[:5] * (i < len(pieces) - 1) for i, p in enumerate(pieces)]
    parts = [p[at : at + CHUNK] for p in pieces for at in range(0, len(p), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; raises ValueError if it is cut short."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
        if at > len(body):
            raise ValueError("a chunk is cut short")


def _record(fields: dict, block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page: a revisit without payload, or a response and its continuations."""
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": origin, "WARC-Date": DATE, "WARC-Target-URI": address,
        "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}", "Page-ID": page_id, "Refers-To-Page-ID": refers_to,
    }
    if refers_to is not None:
        yield _record(fields, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:SEGMENT])
    for segment, at in enumerate(range(SEGMENT, len(block), SEGMENT), 2):
        total = len(block) if at + SEGMENT >= len(block) else None
        yield _record(
            {
                "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": DATE,
                "WARC-Segment-Origin-ID": origin, "WARC-Segment-Number": segment, "WARC-Segment-Total-Length": total,
            },
            block[at : at + SEGMENT],
        )


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write `pages` (page_id, url, html) as WARC files in the new folder `folder`, by any file system Spark knows.

    Of pages with equal payloads of at least STORED_ONCE_FROM bytes, that with the
    largest page_id is stored and the others revisit it; repeated rows of that
    page are stored again.  A null html is an empty payload.
    """
    prepare_workers(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    full = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size")).where(F.col("size") >= STORED_ONCE_FROM)
    stored = large.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    typed = full.join(stored.drop("copies"), "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at : at + 256].astype(object).where(lambda x: x.notna(), None)
                records = [r for row in rows.itertuples(index=False) for r in page_records(*row)]
                yield pd.DataFrame({"record": records})

    whole_ids = [F.col(c).cast("string").alias(c) if c in ("page_id", "refers_to") else F.col(c) for c in typed.columns]
    records = typed.select(*whole_ids).mapInPandas(run, "record binary")
    # Two line ends close every record, so they serve as the text format's line separator.  Archives are gzipped as usual.
    records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
    size = int(fields["Content-Length"])
    if len(rest) < size:
        raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut short")
    number = {k: int(fields[k]) if k in fields else None for k in ("WARC-Segment-Number", "WARC-Segment-Total-Length", "Page-ID", "Refers-To-Page-ID")}
    return (
        fields.get("WARC-Segment-Origin-ID", fields.get("WARC-Record-ID")), number["WARC-Segment-Number"], number["WARC-Segment-Total-Length"],
        number["Page-ID"], fields["WARC-Type"], number["Refers-To-Page-ID"], fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), rest[:size],
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of the archives in `folder`: page_id, payload, payload_bytes, payload_digest, record_type, refers_to, intact.

    Files are read in splits at the version lines.  Records in segments are
    grouped by the first one's identifier, ordered by segment number and checked
    against their total length; bodies are freed of chunked framing.  A revisit
    has no payload, but its size and digest.  `intact` is false if segments are
    missing, a chunk is cut short or the payload doesn't have its digest.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        whole = {c: "Int64" for c in ("segment", "total_length", "page_id", "refers_to")}
        for batch in batches:
            yield pd.DataFrame([_parsed(r) for r in batch["record"]], columns=names).astype(whole)

    lines = spark.read.option("lineSep", VERSION.decode()).text(folder).where("value <> ''")
    records = lines.select(F.col("value").cast("binary").alias("record")).mapInPandas(parse, RECORD)
    segments = records.where("segment IS NOT NULL").groupBy("origin").agg(
        *(F.max(c).alias(c) for c in ("total_length", "page_id", "refers_to", "digest")),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    block = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["block"]))
    whole = records.where("segment IS NULL").select("page_id", "record_type", "refers_to", "digest", "block", F.lit(None).cast("long").alias("total_length"))
    joined = segments.select("page_id", F.lit("response").alias("record_type"), "refers_to", "digest", block.alias("block"), F.coalesce("total_length", F.lit(-1)).alias("total_length"))
    return whole.union(joined).withColumn("content", _content()).select(
        "page_id", "content.payload", "content.payload_bytes", F.coalesce("content.payload_digest", "digest").alias("payload_digest"),
        "record_type", "refers_to",
        (F.col("content.complete") & F.col("digest").eqNullSafe(F.coalesce("content.payload_digest", "digest"))).alias("intact"),
    )


def _content() -> Column:
    @F.pandas_udf("payload binary, payload_bytes long, payload_digest string, complete boolean")
    def content(blocks: pd.Series, kinds: pd.Series, totals: pd.Series) -> pd.DataFrame:
        rows = []
        for block, kind, total in zip(blocks, kinds, totals):
            head, _, body = block.partition(b"\r\n\r\n")
            if kind == "revisit":
                rows.append((None, int(re.search(rb"Content-Length: (\d+)", head)[1]), None, True))
                continue
            complete = pd.isna(total) or total == len(block)
            try:
                payload = unchunked(body) if b"Transfer-Encoding: chunked" in head else body
            except ValueError:
                payload, complete = b"", False
            rows.append((payload, len(payload), sha1(payload).hexdigest(), complete))
        return pd.DataFrame(rows, columns=["payload", "payload_bytes", "payload_digest", "complete"])

    return content("block", "record_type", "total_length")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives, read these back, and list each page's payload size, digest and record."""
    folder = new_work_path(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )

"""Web archives: writing WARC files and reading them back in parallel.

Every record is a gzip member of its own, so a reader may start at any member. The
files are cut into byte ranges; a task looks for gzip magic in its range, decodes
each candidate far enough to see a WARC header, and reads the records that start
inside its range, to their end. Chance occurrences of the magic inside compressed
data fail this test, and no record is read twice or missed.

Pages whose payload occurs several times are stored once: the other records are
``revisit`` records that refer to it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrow import record_batch, slices
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

#: Payloads of at least so many bytes are stored once.
MIN_SHARED_BYTES = 1000
DATE = "2026-01-01T00:00:00Z"
MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
COMPRESSION = 4
#: Bytes of a candidate member that are decoded to see whether a record starts there.
PROBE_BYTES = 512


def plan_records(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: what to store for each page.

    Among equal payloads of at least ``min_shared_bytes``, the page with the largest
    id is stored (each of them, should several rows share that id); for the others
    ``refers_to`` names it. A null payload counts as empty. Null ids never win.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                        payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (rows.filter(F.octet_length("payload") >= min_shared_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
              .filter("n > 1").select("digest", "stored"))
    return rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"))


def record_member(page_id, url: str, payload: bytes, digest: str, refers_to, date: str = DATE) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the HTTP headers only."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Target-URI": "".join(url.split()),
              "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, path: str) -> None:
    """Write planned records to WARC files under ``path``, one file per task.

    Spark's text writer stores the members, so only files of finished tasks appear.
    It ends each row with a separator, for which a zero byte is taken. A member ends
    in the four bytes of its length, of which the last is zero below 16 MB: that byte
    is left out and the separator replaces it. After a longer record the zero stays
    as padding, which gzip readers skip.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "payload"):
                members = [record_member(*r.values()) for r in part.to_pylist()]
                yield record_batch([pa.array([m[:-1] if m[-1] == 0 else m for m in members], pa.binary())],
                                   ["member"])

    members = records.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "member binary")
    members.select(F.col("member").cast("string")).write.text(path, lineSep="\0")


def _read_record(stream, at: int) -> tuple[bytes, bytes] | None:
    """Header and block of the record whose gzip member starts at ``at``, if one does."""
    stream.seek(at)
    unpack = zlib.decompressobj(31)
    try:
        data = unpack.decompress(stream.read(PROBE_BYTES))
        if not data.startswith(b"WARC/"):
            return None
        parts = [data]
        while not unpack.eof:
            more = stream.read(READ_BYTES)
            if not more:
                return None
            parts.append(unpack.decompress(more))
    except zlib.error:
        return None
    head, _, block = b"".join(parts).partition(b"\r\n\r\n")
    return head, block[:-4]


def records_in_range(stream, start: int, end: int) -> Iterator[tuple[bytes, bytes]]:
    """Records whose member starts in ``[start, end)``."""
    at, keep = start, len(MAGIC) - 1
    while at < end:
        stream.seek(at)
        chunk = stream.read(min(READ_BYTES, end - at + keep))
        found = chunk.find(MAGIC)
        while found >= 0 and at + found < end:
            record = _read_record(stream, at + found)
            if record:
                yield record
            found = chunk.find(MAGIC, found + 1)
        if len(chunk) <= keep:
            return
        at += len(chunk) - keep


def read_archives(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read WARC files: ``page_id, url, record_type, payload_digest, refers_to,
    payload_bytes, payload``. Ids are text; a revisit has a null payload, and its
    ``payload_bytes`` are those of the page it refers to."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes))
    ranges = files.select("path", "length", F.explode(starts).alias("start"))
    n = max(1, ranges.count())
    names = ["page_id", "url", "record_type", "payload_digest", "refers_to", "payload_bytes", "payload"]

    def fields(head: bytes) -> dict[str, str]:
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}

    def page(urn: str | None) -> str | None:
        return (urn or "").removeprefix("<urn:page:").removesuffix(">") or None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for r in batch.to_pylist():
                store, name = pa.fs.FileSystem.from_uri(r["path"])
                with store.open_input_file(name) as stream:
                    end = min(r["start"] + split_bytes, r["length"])
                    for head, block in records_in_range(stream, r["start"], end):
                        f = fields(head)
                        http, _, payload = block.partition(b"\r\n\r\n")
                        stored = f["warc-type"] == "response"
                        yield (page(f["warc-record-id"]), f["warc-target-uri"], f["warc-type"],
                               f["warc-payload-digest"].removeprefix("sha1:"), page(f.get("warc-refers-to")),
                               int(fields(http)["content-length"]), payload if stored else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        ready, size = [], 0
        for row in rows(batches):
            ready.append(row)
            size += 500 + len(row[-1] or b"")
            if size > 8 << 20:
                yield record_batch([pa.array(x, t) for x, t in zip(zip(*ready), types)], names)
                ready, size = [], 0
        if ready:
            yield record_batch([pa.array(x, t) for x, t in zip(zip(*ready), types)], names)

    return ranges.repartition(n, "path", "start").mapInArrow(
        run, "page_id string, url string, record_type string, payload_digest string, "
             "refers_to string, payload_bytes bigint, payload binary")


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record.

    Digests of stored payloads are computed anew from what was read.
    """
    path = new_work_dir(spark, "warc") + "/archives"
    pages = read_table(spark, data_dir, "pages")
    write_archives(plan_records(pages), path)
    id_type = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(
        F.col("page_id").cast(id_type), "payload_bytes",
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast(id_type))

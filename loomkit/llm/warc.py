"""Web archives (WARC 1.1) with an index for reading single records.

Writing: each task appends its records to archive files, every record a gzip
member of its own, and returns one index row a record: file, offset, length,
URL and payload digest. The index is stored as a table when all tasks are done,
and only files named in it count; what a lost executor left behind is ignored.

Reading: the wanted index rows are sorted by file and offset and dealt out in
ranges. Neighbouring records are fetched with one read.

A payload that several records share is stored once. The record with the
largest id is the response; the others are revisits that refer to it. Payloads
under ``REVISIT_BYTES`` are always stored.

Archives are written and read by the Python workers through pyarrow, so the
folder must be on a file system it supports (local or mounted, HDFS, S3, GCS).

Defined results for unusual input: null payloads are empty; a record without id
is never referred to; rows that repeat the largest id of a payload are all
responses; null URLs have no target header; line breaks in URLs are escaped.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.storage import bound_text_batches, stored
from loomkit.session import run_dir
from loomkit.sources.tables import read_table

REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
TASK_BYTES = 32 << 20
INDEX = "file string, offset long, length long, url string, digest string"
RECORDS = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(row, date: str) -> bytes:
    """One record; ``row`` has id, url, payload, digest (hexadecimal SHA-1) and refers_to (null for a response)."""
    revisit = pd.notna(row.refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    block = http if revisit else http + row.payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{'' if pd.isna(row.id) else int(row.id)}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row.digest)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if row.url is not None:
        fields["WARC-Target-URI"] = row.url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:record:{int(row.refers_to)}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """A record's id, url, type, refers_to, payload size, payload digest and payload (null for a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:record:").rstrip(">")) else None
    own = number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To")
    if fields["WARC-Type"] == "revisit":
        size = int(http.decode().split("Content-Length: ")[1].split("\r\n")[0])
        return *own, size, base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(), None
    return *own, len(payload), hashlib.sha1(payload).hexdigest(), payload


def file_system(folder: str):
    """pyarrow's file system for a folder, and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and "://" not in folder else folder)


def write_archives(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write rows id, url, payload, digest, refers_to as archives below ``folder`` and return their index."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for row in batch.itertuples(index=False):
                if out is None or offset > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(wbits=31)
                data = packer.compress(record(row, date)) + packer.flush()
                out.write(data)
                index.append((name, offset, len(data), row.url, row.digest))
                offset += len(data)
            yield pd.DataFrame(index, columns=["file", "offset", "length", "url", "digest"])
        if out is not None:
            out.close()

    bound_text_batches()
    return stored(records.select("id", "url", "payload", "digest", "refers_to").mapInPandas(write, INDEX), "warc_index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, as RECORDS; ``index`` may be any selection."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(folder)

        def fetch(file: str, ranges: list[tuple[int, int]]) -> pd.DataFrame:
            start, end = ranges[0][0], sum(ranges[-1])
            with system.open_input_file(f"{path}/{file}") as source:
                source.seek(start)
                data = source.read(end - start)
            rows = [parse(zlib.decompress(data[a - start : a - start + n], wbits=31)) for a, n in ranges]
            return pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype({"id": "Int64", "refers_to": "Int64"})

        for batch in batches:
            open_file, ranges = "", []
            for file, offset, length in zip(batch["file"], batch["offset"].tolist(), batch["length"].tolist()):
                if ranges and (file != open_file or offset - sum(ranges[-1]) > GAP_BYTES or offset + length - ranges[0][0] > READ_BYTES):
                    yield fetch(open_file, ranges)
                    ranges = []
                open_file = file
                ranges.append((offset, length))
            if ranges:
                yield fetch(open_file, ranges)

    bound_text_batches()
    total = index.agg(F.sum("length")).first()[0] or 0
    dealt = index.select("file", "offset", "length").repartitionByRange(total // TASK_BYTES + 1, "file", "offset")
    return dealt.sortWithinPartitions("file", "offset").mapInPandas(read, RECORDS)


def with_revisits(records: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to`` to rows id, url, payload."""
    known = records.withColumn("payload", F.coalesce("payload", F.lit("").cast("binary"))).withColumn("digest", F.sha1("payload"))
    large = known.where(F.octet_length("payload") >= REVISIT_BYTES)
    shared = large.groupBy("digest").agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    refers = F.when(~F.col("id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to")
    return known.join(shared, "digest", "left").select("id", "url", "payload", "digest", refers)


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all stored pages and read them back: page_id, payload_bytes, payload_digest, record_type, refers_to, url."""
    pages = read_table(spark, base_dir, "pages")
    records = with_revisits(pages.select(F.col("page_id").alias("id"), "url", F.col("html").cast("binary").alias("payload")))
    folder = run_dir(spark, "warc")
    back = read_records(write_archives(records, folder), folder)
    return back.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

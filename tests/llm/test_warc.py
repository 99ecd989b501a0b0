"""Archives: exact round trip, revisits, and reading single records through the index."""

import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from loomkit.llm import warc
from loomkit.session import run_dir


def test_round_trip(spark):
    big = "<p>é WARC/1.1\r\n\r\n" + "x" * 1200
    rows = [(1, "http://a.example/1", big), (7, "http://a.example/7", big), (3, None, big), (4, "http://b\r\nx: y", "short"), (5, "u", "short"), (6, "u", None), (None, "u", big), (8, "u", ""), (9, "u", "y" * 300_000), (9, "u", "y" * 300_000)]
    pages = spark.createDataFrame(rows, "id long, url string, payload string").withColumn("payload", F.col("payload").cast("binary"))
    folder = run_dir(spark, "warc")
    index = warc.write_archives(warc.with_revisits(pages), folder)
    assert index.count() == len(rows)
    found = warc.read_records(index, folder).collect()
    expected = []
    for i, _, text in rows:
        data = (text or "").encode()
        revisit = text == big and i != 7
        expected.append((i or 0, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None, None if revisit else data))
    key = lambda r: r[:2]
    assert sorted(((r.id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload else r.payload if r.payload is None else b"") for r in found), key=key) == sorted(expected, key=key)

    one = warc.read_records(index.where("url = 'http://a.example/7'"), folder).collect()
    assert [(r.id, bytes(r.payload)) for r in one] == [(7, big.encode())]
    files = list(Path(folder.removeprefix("file:")).glob("*.warc.gz"))
    assert sum(gzip.decompress(f.read_bytes()).count(b"\r\nWARC-Record-ID: ") for f in files) == len(rows)
    assert warc.read_records(warc.write_archives(warc.with_revisits(pages.limit(0)), folder), folder).count() == 0


def test_stored_table_columns(spark, tmp_path):
    big, other = "é" * 500, "<p>" + "z" * 997
    html = {3: big, 9: big, 12: big, 4: "short", 5: "short", 6: None, 7: other, 8: "x" * 999, 10: "x" * 999}
    spark.createDataFrame([(i, f"http://a/{i}", h, 1) for i, h in html.items()], "page_id long, url string, html string, digest int").write.parquet(f"{tmp_path}/pages.parquet")
    want = set()
    for i, h in html.items():
        data = (h or "").encode()
        response = max(j for j, x in html.items() if x == h) if len(data) >= 1000 else i
        want.add((i, len(data), hashlib.sha1(data).hexdigest(), "response" if response == i else "revisit", None if response == i else response))
    assert {tuple(r)[:5] for r in warc.page_archive(spark, str(tmp_path)).collect()} == want

"""Archives: a round trip through small byte ranges, and standard gzip members."""

from __future__ import annotations

import glob
import gzip
import hashlib
import os

from tidewater.llm.warc import MAGIC, plan_records, read_archives, write_archives


def test_round_trip_in_small_ranges(spark, tmp_path):
    # Made-up pages; one payload holds text that looks like the start of a record.
    noise = "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(400))
    pages = [(1, "http://a.net/1", "x" * 1000), (2, "http://a.net/2", "x" * 1000), (3, None, "x" * 1000),
             (4, "u r\r\nl", "x" * 999), (5, "", "x" * 999), (6, "ü", None), (7, "v", ""), (8, "w", "é\r\n\r\n" * 300),
             (9, "n", noise), (10, "m", MAGIC.decode("latin-1") + "WARC/1.1\r\n" + noise), (None, "null id", "x" * 1000),
             (11, "big", noise * 700)]
    docs = spark.createDataFrame([(*p, 0) for p in pages], "page_id bigint, url string, html string, digest int")
    path = str(tmp_path / "archives")
    write_archives(plan_records(docs).repartition(3), path)
    got = read_archives(spark, path, split_bytes=700).collect()
    assert len(got) == len(pages)
    by_id = {r.page_id and int(r.page_id): r for r in got}
    for page, _, html in pages:
        r, payload = by_id[page], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page in (None, 1, 2):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "3", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
    # Other tools read the files as well.
    content = b"".join(gzip.open(f).read() for f in glob.glob(os.path.join(path, "part-*")))
    assert content.count(b"WARC-Record-ID") == len(pages)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "page_id bigint, url string, html string")
    write_archives(plan_records(docs), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []

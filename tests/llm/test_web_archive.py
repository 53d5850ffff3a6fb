from __future__ import annotations

import base64
import hashlib
import re

from barcast.llm.web_archive import read_index, read_records, write_archive


def test_records_round_trip(spark, tmp_path):
    html = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "", 5: "é\r\n\r\nWARC/1.1\r\n", 6: "<p>a</p>", 7: "x" * 100_000, 0: "y"}
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://e.example/{i}", h, "d") for i, h in html.items()],
                                  "page_id long, url string, html string, digest string")
    for min_bytes in (0, 3):
        path = str(tmp_path / str(min_bytes))
        write_archive(pages, path, min_bytes)
        index = {r.page_id: r for r in read_index(spark, path).collect()}
        records = {r.page_id: r for r in read_records(spark, path).collect()}
        assert index.keys() == records.keys() == html.keys()
        for i, text in html.items():
            payload = (text or "").encode()
            first = min(k for k, t in html.items() if (t or "") == (text or ""))
            revisit = i != first and len(payload) >= min_bytes
            assert (index[i].record_type, index[i].refers_to) == (("revisit", first) if revisit else ("response", None))
            assert index[i].payload_bytes == len(payload)
            assert index[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert bytes(records[i].payload) == payload
            head, block = bytes(records[i].record).split(b"\r\n\r\n", 1)
            length = int(re.search(rb"Content-Length: (\d+)$", head)[1])
            assert block[length:] == b"\r\n\r\n"
            assert revisit or block[:length].split(b"\r\n\r\n", 1)[1] == payload
    assert spark.read.parquet(f"{path}/payloads").count() == len({t or "" for t in html.values()})


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert read_index(spark, str(tmp_path / "a")).collect() == []

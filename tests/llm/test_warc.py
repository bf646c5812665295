"""Archives: every page comes back from its own record."""

import hashlib
import io
import zlib

from pyspark.sql import functions as F

from atelier.llm.warc import archive_pages, inflated, normalise, records, response


def test_normaliser_rewrites_each_record_as_a_member():
    pages = [(i, f"http://a.example/{i} x\n", b"<p>\r\n\r\n" + b"WARC/1.1\r\n" * i) for i in range(50)]
    stream = io.BytesIO(zlib.compress(b"".join(response(*p) for p in pages), wbits=31))
    out = io.BytesIO()
    index = normalise(stream, out, {3: 40})
    assert len(index) == 50
    for (at, size), (page_id, _, payload) in zip(index, pages, strict=True):
        [(fields, block)] = records(inflated(io.BytesIO(out.getvalue()[at : at + size])))
        assert fields["WARC-Record-ID"] == f"<urn:page:{page_id}>"
        assert (block == b"" and fields["WARC-Type"] == "revisit") if page_id == 3 else block.endswith(b"\r\n\r\n" + payload)


def expected(pages):
    out, last = {}, {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = hashlib.sha1(payload).hexdigest()
        if len(payload) >= 1000:
            last[digest] = max(last.get(digest, page_id), page_id)
        out[page_id] = (len(payload), digest)
    return {i: (n, d, "response" if last.get(d, i) == i else "revisit", None if last.get(d, i) == i else last[d]) for i, (n, d) in out.items()}


def check(df):
    want = expected([(r.page_id, r.url, r.html) for r in df.select("page_id", "url", "html").collect()])
    rows = archive_pages(df).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == want
    assert len(rows) == len(want)


def test_pages(spark):
    big, short = "é" * 600, "x" * 999
    rows = [(i, None if i == 2 else "http://x.example/ü\t", [big, short, None, "", big, "y" * 1000][i % 6]) for i in range(40)]
    check(spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"path": F.lit(1), "size": F.lit("s")}).repartition(3))


def test_given_pages(spark, small_dir):
    check(spark.read.parquet(f"{small_dir}/pages.parquet"))


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_pages(empty).collect() == []
    twice = spark.createDataFrame([(1, "u", "z" * 2000)] * 3 + [(None, "u", "v")], empty.schema)
    assert sorted(r.record_type for r in archive_pages(twice).collect()) == ["response", "revisit", "revisit"]

"""URL rules, web archives and vector search against plain versions, on small made-up rows."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import url_rules, vector_search, warc


def test_url_rules(spark):
    urls = ["http://A.Example.org/en/12?x", "https://example.org/es/", "http://example.org", "http://x.com/fr/a#b", None,
            "no address", "http://my.casino-win.net/", "http://notcasino.net/casino", "ftp://org/", "http://example.org/en/2",
            "http://example.orgs/es/", "http:///path", "http://h?q://z/", "http://exampleXorg/es/"]
    rules = [url_rules.site_rule("allow", "org", "/"), url_rules.site_rule("block", "example.org", "/es/"),
             url_rules.site_rule("block", "example.org", "/en/1"), url_rules.site_rule("allow", "com", "/fr/"),
             url_rules.word_rule("casino")]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)] + [(0, urls[0], "kept")], "page_id long, url string, token string")
    rows = url_rules.judge_urls(pages, rules).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == len(urls) + 1 and all(r.token == "kept" for r in rows)
    assert [got[i] for i in range(len(urls))] == [
        ("a.example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "/es/", "example.org/es/", "block"),
        ("example.org", "", None, "allow"), ("x.com", "/fr/a", "com/fr/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("my.casino-win.net", "/", None, "block"), ("notcasino.net", "/casino", None, "allow"),
        ("org", "/", "org/", "allow"), ("example.org", "/en/2", "org/", "allow"), ("example.orgs", "/es/", None, "allow"),
        ("", "/path", None, "allow"), ("h", "", None, "allow"), ("examplexorg", "/es/", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    with pytest.raises(ValueError):
        url_rules.judge_urls(pages, [url_rules.UrlRule("all", "block", ".", (), 1)])


def test_archives_round_trip(spark, scratch):
    rng = random.Random(1)
    long = "".join(rng.choices("aé\r\n0日", k=9000))
    html = [None, "", "<p>WARC/1.1\r\n\r\n</p>", long, long, "0\r\n\r\n", "x"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}\nb", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    for least, folder in ((0, "all"), (5, "long")):
        warc.write_warc(pages, f"{scratch}/{folder}", min_revisit_bytes=least, segment_bytes=700, chunk_bytes=64, records_per_file=5)
        got = {r.page_id: r for r in warc.read_warc(spark, f"{scratch}/{folder}").collect()}
        assert len(got) == len(html)
        for i, text in enumerate(html):
            data = (text or "").encode()
            first = min(j for j, h in enumerate(html) if (h or "") == (text or "")) if len(data) >= least else i
            r = got[i]
            assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
            assert r.payload is None if first != i else bytes(r.payload) == data
    warc.write_warc(pages.limit(0), f"{scratch}/none")
    assert warc.read_warc(spark, f"{scratch}/none").count() == 0


def test_archives_from_elsewhere(spark, tmp_path):
    """Archives with one gzip member per record and record kinds of other tools. All records are made up."""
    def record(kind, rest, block):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{rest}>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
                f"WARC-Target-URI: http://a/{rest}\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    records = [record("warcinfo", 0, b"software: made up\r\n"), record("request", 1, b"GET / HTTP/1.1\r\n\r\n"),
               record("response", 2, b"HTTP/1.1 200 OK\r\nX:1\r\n\r\nfirst"), record("response", 3, b"HTTP/1.1 200 OK\r\n\r\nsecond"),
               record("revisit", 4, b"HTTP/1.1 200 OK\r\n\r\n")]
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "plain.warc").write_bytes(record("response", 5, b"HTTP/1.1 200 OK\r\n\r\nthird"))
    got = {r.url[-1]: (r.record_type, r.payload and bytes(r.payload)) for r in warc.read_warc(spark, str(tmp_path)).collect()}
    assert got == {"2": ("response", b"first"), "3": ("response", b"second"), "4": ("revisit", None), "5": ("response", b"third")}


def test_written_records_stand_alone(spark, tmp_path):
    """Each record unpacks by itself and carries what the format requires."""
    pages = spark.createDataFrame([(i, f"http://a/{i}", "x" * 900 * i) for i in range(4)], "page_id long, url string, html string")
    warc.write_warc(pages.coalesce(1), f"{tmp_path}/a", segment_bytes=1000, date=datetime(2024, 5, 6, 7, 8, 9))
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "a").glob("part-*")))
    members = 0
    while data:
        unpack = zlib.decompressobj(31)
        (headers, _), = warc.parse_records(unpack.decompress(data))
        assert headers["warc-date"] == "2024-05-06T07:08:09Z" and headers["warc-target-uri"].startswith("http://a/")
        data, members = unpack.unused_data, members + 1
    assert members > 4


def test_vector_search_recall_and_order(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(3000, 32)).astype(np.float32)
    v[100:160] = v[100]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0, None] * 16), (5004, [float("inf")] * 32), (5005, [])]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + odd, "vec_id long, embedding array<float>")
    got = vector_search.nearest(table, F.col("vec_id") % 50 == 0, k=10, block_vectors=700, block_queries=20, least=200).toPandas()
    assert len(got) == 600
    scores = v.astype(float) @ v.astype(float).T
    found = 0
    for q, hits in got.groupby("query_id"):
        hits = hits.sort_values("rank")
        want = [i for i in np.lexsort((np.arange(3000), -scores[q])) if i != q][:10]
        found += len(set(want) & set(hits.vec_id))
        assert np.allclose(hits.score, scores[q, hits.vec_id]) and hits["rank"].tolist() == list(range(1, 11))
    assert found / len(got) >= 0.9
    assert got[got.query_id == 100].sort_values("rank").vec_id.tolist() == list(range(101, 111))
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_more_equal_vectors_than_are_compared(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(size=(1500, 16)).astype(np.float32)
    same = np.sort(rng.choice(1500, 500, replace=False))
    v[same] = v[same[0]]
    near = np.setdiff1d(np.arange(1500), same)[:5]
    v[near] = v[same[0]] * 1.01 + rng.normal(size=(5, 16)).astype(np.float32) * 0.01
    rows = [(int(i), v[i].tolist()) for i in rng.permutation(1500)]
    table = spark.createDataFrame(rows + rows[:300], "vec_id long, embedding array<float>")
    asked = [int(i) for i in (same[0], same[3], same[-1], near[0])]
    got = vector_search.nearest(table, F.col("vec_id").isin(asked), k=10, share=0.1, least=100).toPandas()
    scores = v.astype(float) @ v.astype(float).T
    for q in asked:
        want = [i for i in np.lexsort((np.arange(1500), -scores[q].round(9))) if i != q][:10]
        assert got[got.query_id == q].sort_values("rank").vec_id.tolist() == want


def test_one_vector_of_another_length_leaves_the_rest(spark):
    first = spark.range(200).orderBy(F.xxhash64("id")).first().id
    v = np.random.default_rng(6).normal(size=(200, 8))
    table = spark.createDataFrame([(i, x.tolist()[:3 if i == first else 8]) for i, x in enumerate(v)],
                                  "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, F.lit(True), k=5).toPandas()
    assert set(got.query_id) == set(range(200)) - {first} and len(got) == 199 * 5

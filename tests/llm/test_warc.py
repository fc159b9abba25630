import base64
import gzip
import hashlib
import io

import pytest

from feeledger.llm import warc

# Made-up pages: equal payloads, empty and null ones, line breaks in a url.
PAGES = [(1, "http://a/", "<p>x</p>\r\n\r\n"), (2, None, None), (3, "http://b/\r\nEvil: 1", ""), (4, "http://c/", "<p>x</p>\r\n\r\n"),
         (5, "http://d/é", "é" * 100_000), (6, "http://e/", "WARC/1.1\r\n\r\n"), (7, "http://f/", "<p>x</p>\r\n\r\n")]


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_round_trip(spark, scratch, least_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS digest").repartition(2)
    archives = warc.write_archives(pages, f"{scratch}/a", least_bytes=least_bytes, archive_bytes=300)
    assert archives.count() > 1
    got = {int(r["record_id"]): r for r in warc.read_archives(archives, f"{scratch}/a").collect()}
    assert sorted(got) == [p[0] for p in PAGES]
    for key, url, html in PAGES:
        payload = (html or "").encode()
        last = max(k for k, _, h in PAGES if (h or "") == (html or "")) if len(payload) >= least_bytes else key
        r = got[key]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if last == key else ("revisit", str(last)))
        assert r["payload"] == (payload if last == key else None)
        assert r["url"] == (url and url.replace("\r", "%0D").replace("\n", "%0A"))


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, f"{scratch}/b"), f"{scratch}/b").count() == 0


def test_archives_are_plain_gzip_and_damage_is_found():
    packed = warc.record("1", "http://a/", b"abc", None) + warc.record("2", None, b"abc", "1")
    assert gzip.decompress(packed).count(b"WARC/1.1") == 2
    assert [warc.parse(m)["record_type"] for m in warc.members(io.BytesIO(packed))] == ["response", "revisit"]
    with pytest.raises(warc.DamagedArchive):
        list(warc.members(io.BytesIO(packed[:-3])))
    plain = gzip.decompress(warc.record("1", None, b"abc", None))
    with pytest.raises(warc.DamagedArchive):
        warc.parse(plain.replace(b"abc", b"abd"))
    with pytest.raises(warc.DamagedArchive):
        warc.parse(plain.replace(b"abc", b"abcd"))

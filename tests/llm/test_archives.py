import base64
import hashlib
import io

from cfdiflow.llm import archives
from cfdiflow.session import work_dir


def test_pages_survive_the_archives(spark):
    same = "<p>é equal\r\n\r\nWARC/1.1</p>"
    pages = [(1, "http://a/", same, 0), (9, "http://b/\nx", same, 0), (5, None, same, 0), (2, "u", None, 0), (3, "u", "", 0),
             (4, "u", "alone", 0), (None, "u", same, 0), (None, "v", "no key", 0), (6, "u", "x" * 3_000_000, 0)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, digest int").repartition(3)
    got = {(r["page_id"], r["url"]): r for r in archives.read_archives(archives.write_archives(table, work_dir(spark, "warc"))).collect()}
    assert len(got) == len(pages)
    response = {same: 9, "": 3}
    for page_id, url, html, _ in pages:
        r = got[page_id, (url or "").replace("\n", "")]
        payload = (html or "").encode()
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = response.get(html or "")
        want = ("revisit", first) if first is not None and page_id != first else ("response", None)
        assert (r["record_type"], r["refers_to"]) == want
    assert archives.read_archives(archives.write_archives(table.limit(0), work_dir(spark, "warc"))).count() == 0


def test_revisit_record_has_headers_only():
    raw = archives.write_record(3, "http://a/", b"payload", 7, True, "2020-01-01T00:00:00Z")
    (fields, block), = archives.read_records(io.BytesIO(raw))
    assert block == archives.HTTP_HEAD and fields["WARC-Refers-To"] == "<urn:page:7>" and fields["WARC-Payload-Length"] == "7"

"""Old archives as they are found: bare line feeds, damaged headers, repeated records and files that break off. All are made up here."""

import gzip

import pytest
from pyspark.sql import functions as F

from mirante.llm.web_archives import arc_records, convert_arc, mark_revisits, read_warc, write_warc

ABOUT = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
START = b"filedesc://f.arc 0.0.0.0 20000101000000 text/plain %d\n%s\n" % (len(ABOUT), ABOUT)


def record(url: bytes, block: bytes, length: bytes | None = None) -> bytes:
    return b"%s 192.0.2.1 20000203040506 text/html %s\n%s\n" % (url, length or b"%d" % len(block), block)


@pytest.mark.parametrize("end", [b"\n", b"\r\n"])
def test_headers_end_at_the_first_blank_line(end):
    head = b"HTTP/1.0 200 OK" + end + b"A: 1" + end + end
    [r] = arc_records(START + record(b"http://a/", head + b"text\r\n\r\nmore\n\n"))
    assert (r["http"], r["payload"]) == (head, b"text\r\n\r\nmore\n\n")


def test_damaged_headers_lose_their_own_record_only():
    bad = record(b"http://bad/", b"lost", b"many") + b"http://short/ 5\nlost\n" + b"\xff\xfe\n"
    for start in (START, b""):
        assert [r["url"] for r in arc_records(start + record(b"http://a/", b"1") + bad + record(b"http://b/ c", b"2"))] == ["http://a/", "http://b/ c"]


def test_files_that_break_off_give_their_whole_records():
    whole = START + record(b"http://a/", b"first") + record(b"http://b/", bytes(range(256)) * 99)
    assert [r["url"] for r in arc_records(whole[:-50])] == ["http://a/"]
    members = gzip.compress(START + record(b"http://a/", b"first")) + gzip.compress(record(b"http://b/", b"second"))
    assert [r["url"] for r in arc_records(members[:-12])][:1] == ["http://a/"] and len(list(arc_records(members))) == 2
    assert list(arc_records(b"")) == [] and list(arc_records(b"\x1f\x8b")) == [] and len(list(arc_records(members + b"no gzip"))) == 2


def test_repeated_records_and_files_revisit_one_response(spark, tmp_path):
    same = record(b"http://a/", b"HTTP/1.0 200 OK\n\nsame")
    files = spark.createDataFrame([("x", START + same + same), ("y", START + same + same)], "path string, content binary")
    write_warc(mark_revisits(convert_arc(files), F.lit(1)), str(tmp_path / "warc"))
    rows = read_warc(spark, str(tmp_path / "warc")).collect()
    [response] = [r for r in rows if r.record_type == "response"]
    assert len({r.record_id for r in rows}) == 4 and {r.refers_to for r in rows} == {None, response.record_id}
    assert {r.payload_bytes for r in rows} == {4} and bytes(response.payload) == b"same"

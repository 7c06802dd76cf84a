import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from apptally.llm import warc

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version, records):
    """An ARC file (made up for the test) from (url, date, type, block) records."""
    about = f"{version} 0 test\n{V1 if version == 1 else V2}\n".encode()
    extra = " " if version == 1 else " 200 - - 0 x.arc "
    out = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain" + extra.encode() + str(len(about)).encode() + b"\n" + about
    for url, date, mime, block in records:
        out += f"\n{url} 192.0.2.1 {date} {mime}{extra}{len(block)}\n".encode() + block
    return out + b"\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_both_versions_become_warc(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
    same, odd = "<p>é</p>\r\n\r\nWARC/1.1\r\n".encode(), bytes(range(256))
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(arc(1, [
        ("http://a/1", "20010203040507", "text/html", http + same), ("http://a/2", "20010203040506", "text/html", http),
        ("http://a/3", "2001", "image/gif", http + odd)]))
    (tmp_path / "arc" / "b.arc").write_bytes(arc(2, [
        ("http://b/1", "20010203040506", "text/html", http + same), ("dns:b", "20010203040506", "text/dns", b"b 1"),
        ("http://b/2", "20010203040509", "text/html", http)]) + b"http://cut 192.0.2.1 2001")
    rows = {r.url: r for r in warc.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()}
    assert {u: (r.type, r.payload_bytes, r.digest) for u, r in rows.items()} == {
        "http://a/1": ("revisit", len(same), digest(same)), "http://b/1": ("response", len(same), digest(same)),
        "http://a/2": ("response", 0, digest(b"")), "http://b/2": ("revisit", 0, digest(b"")),
        "http://a/3": ("response", 256, digest(odd)), "dns:b": ("resource", 3, digest(b"b 1"))}
    assert rows["http://a/1"].refers_to == rows["http://b/1"].record_id
    assert rows["http://b/1"].refers_to is None
    files = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("part*"))
    assert files.count(b"WARC-Type: ") == 6 and b"WARC-Date: 2001-01-01T00:00:00Z" in files
    assert b"WARC-Date: 2001-02-03T04:05:07Z" in files


def test_repeated_records_and_header_fields(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    block = b"HTTP/1.1 200 OK\r\nX-Key: 7\r\n\r\nbody"
    (tmp_path / "arc" / "a.arc").write_bytes(arc(1, [("http://a", "20010203040506", "text/html", block)] * 3))
    out = warc.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), order=F.lit(0))
    assert out.select(warc.http_header("x-key")).distinct().collect() == [("7",)]
    assert sorted(r.type for r in out.collect()) == ["response", "revisit", "revisit"]


def test_odd_record_lines_do_not_end_a_file(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    day = "20010203040506"
    content = arc(1, [("http://a/with two spaces", day, "text/html", b"1"), ("http://b", day, "text/html; charset=x", b"2"),
                      ("http://c", day, "text/html", b"3")])
    # lines damaged for the test: fields are missing, no length, a length past the end of the file
    content += b"http://short 5\nab\nd\n\nno length\nlost\n" + f"http://d 192.0.2.1 {day} text/html 1\n4\n".encode()
    content += f"http://long 192.0.2.1 {day} text/html 999999\nx\nhttp://e 192.0.2.1 {day} text/html 1\n5\n".encode()
    (tmp_path / "arc" / "a.arc").write_bytes(content)
    got = {r.url: (r.payload, r.mime, r.date) for r in warc.read_arc(spark, str(tmp_path / "arc")).collect()}
    at = "2001-02-03T04:05:06Z"
    assert got == {"http://a/with two spaces": (b"1", "text/html", at), "http://b": (b"2", "text/html; charset=x", at),
                   "http://c": (b"3", "text/html", at), "http://d": (b"4", "text/html", at), "http://e": (b"5", "text/html", at)}
    lost = warc.unreadable_arc(spark, str(tmp_path / "arc")).orderBy("place_bytes").collect()
    assert [r.line.split(" 192")[0] for r in lost] == ["http://short 5", "no length", "http://long"]
    assert all(content[r.place_bytes:].startswith(r.line.encode()) for r in lost)


def test_empty_archive(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(b"")
    assert warc.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).count() == 0

"""Archives: round trip, equal payloads, and recovery from damage made for the test."""

from __future__ import annotations

import gzip
import io
import random

from leadlens.llm.files import located
from leadlens.llm.warc import Archive, archive_pages, digest, read_archives, record


def read(raw: bytes):
    return list(Archive(io.BytesIO(raw), len(raw)).records())


def test_damaged_members_are_skipped_and_reported():
    rng = random.Random(2)
    members = [gzip.compress(record(f"urn:page:{i}", "http://a.example/", rng.randbytes(rng.randint(0, 900_000)))) for i in range(6)]
    broken = bytearray(members[2])
    broken[len(broken) // 2] ^= 0xFF
    raw = b"".join([members[0], b"junk", members[1], bytes(broken), members[3], members[4], members[5][:-9]])
    found = read(raw)
    assert [f.fields["warc-record-id"] for f in found if f.fields] == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
    gaps = [f.end - f.start for f in found if not f.fields]
    assert gaps == [4, len(broken), len(members[5]) - 9]
    assert [f.start for f in found[1:]] == [f.end for f in found[:-1]] and found[-1].end == len(raw)


def test_plain_records_with_a_wrong_length_or_digest_are_skipped():
    good = [record(f"urn:page:{i}", "u", b"WARC/1.1 in the text " * i) for i in range(4)]
    wrong = good[2].replace(b"in the text", b"IN the text", 1)
    found = read(good[1] + wrong + good[3].replace(b"Content-Length: ", b"Content-Length: 9", 1) + good[0])
    assert [f.fields["warc-record-id"] for f in found if f.fields] == ["<urn:page:1>", "<urn:page:0>"]
    assert read(b"") == [] and [f.fields for f in read(b"nothing here")] == [None]


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, tmp_path):
    long = "é" * 700_000
    rows = [(1, "u1", "same"), (7, "u7", "same"), (3, None, "same"), (4, "u4", None), (2, "u2", ""), (5, "u\r\n5", long), (None, "x", "own"), (9, "r", "twice"), (9, "r", "twice")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, payload int")
    archives = archive_pages(pages, str(tmp_path / "archives"))
    found = read_archives(archives).collect()
    assert not any(r.damaged for r in found)
    by_id = {r.record_id: r for r in found}
    assert len(found) == len(rows)
    assert {k: v.refers_to for k, v in by_id.items() if v.record_type == "revisit"} == {"urn:page:1": "urn:page:7", "urn:page:3": "urn:page:7", "urn:page:2": "urn:page:4"}
    assert bytes(by_id["urn:page:5"].payload).decode() == long
    assert (by_id["urn:page:1"].payload_bytes, by_id["urn:page:1"].payload_digest) == (4, digest(b"same"))
    system, name = located(archives.first().path)
    assert system.get_file_info(name).size > 0
    assert read_archives(archive_pages(pages.limit(0), str(tmp_path / "none"))).count() == 0

"""CSV shards: record parsing, audits on a made-up shard, export round trip."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime

from leadlens.operators import quality as Q
from leadlens.sources import shards as S

HEADER = "ContactId,FullName,Email"


def _shards(spark, files: dict[str, bytes], entity="Contacts"):
    rows = [(name, entity, datetime(2026, 6, 1), content) for name, content in files.items()]
    return spark.createDataFrame(rows, "file_name string, entity string, modified_at timestamp, content binary")


def test_parse_records_rules():
    text = 'a,b\r\n\r\n"x\r\ny",z\nq\rr,s\n"say ""hi""",t'
    assert S.parse_records(text) == [["a", "b"], [], ["x\r\ny", "z"], ["q\rr", "s"], ['say "hi"', "t"]]


def test_decode_drops_one_bom_and_replaces_bad_bytes():
    assert S.decode(b"\xef\xbb\xbfa\xffb") == "a�b"


def test_audits_on_a_dirty_shard(spark):
    # A made-up shard with one of each defect.
    body = (
        "﻿" + HEADER + "\r\n"
        "c1,Ann,ann@x.test\r\n"
        "c2,\"Bo\nb\",b@x.test\r\n"
        ",Empty Key,e@x.test\r\n"
        "c3,Tab\there, padded \r\n"
        "c4,Café,x@x.test\r\n"
        "c5,too,many,fields\r\n"
        "c6,Nul\x00,n@x.test\n"
    ).encode("utf-8")
    shards = _shards(spark, {"dirty.csv": body, "clean.csv": (HEADER + "\r\nc9,Zed,z@x.test\r\n").encode()})
    files = {r.FileName: r for r in Q.audit_shard_files(shards).collect()}
    d = files["dirty.csv"]
    assert d.HasBom and d.ValidUtf8 and d.NulBytes == 1 and d.BareLfCount == 2
    assert d.PhysicalLines == 9 and d.LogicalRows == 8 and d.ExtraLines == 1
    assert not files["clean.csv"].HasBom
    rows = {r.FileName: r for r in Q.audit_shard_rows(shards).collect()}
    assert (rows["dirty.csv"].DataRows, rows["dirty.csv"].WrongWidthRows, rows["dirty.csv"].EmptyKeyRows) == (7, 1, 1)
    fields = {(r.FileName, r.ColumnName): r for r in Q.audit_fields(shards).collect()}
    assert fields[("dirty.csv", "FullName")].Newlines == 1
    assert fields[("dirty.csv", "FullName")].Tabs == 1
    assert fields[("dirty.csv", "FullName")].NonNfc == 1
    assert fields[("dirty.csv", "FullName")].Controls == 1
    assert fields[("dirty.csv", "Email")].Untrimmed == 1
    assert ("dirty.csv", "col3") in fields or all(k[0] != "clean.csv" for k in fields)
    gate = {r.FileName: r for r in Q.audit_gate(shards).collect()}
    assert gate["clean.csv"].Passed and not gate["dirty.csv"].Passed
    manifest = {r.FileName: r for r in Q.build_manifest(shards).collect()}
    assert manifest["clean.csv"].Rows == 1 and manifest["clean.csv"].Columns == 3
    assert manifest["dirty.csv"].Fingerprint == manifest["clean.csv"].Fingerprint
    assert manifest["dirty.csv"].TotalRows == manifest["dirty.csv"].Rows + 1


def test_load_keeps_first_row_and_quarantines(spark):
    a = (HEADER + ",DateAddedUtc\r\nc1,First,f@x,2026-01-01T00:00:00.000Z\r\nc2,Only,o@x,junk\r\n").encode()
    b = (HEADER + ",DateAddedUtc\r\nc1,Second,s@x,2026-01-02T00:00:00.000Z\r\nc3,short\r\n").encode()
    loaded, bad = S.load_contacts(S.shard_records(_shards(spark, {"a.csv": a, "b.csv": b})))
    got = {r.ContactId: r for r in loaded.collect()}
    assert set(got) == {"c1", "c2"}
    assert got["c1"].FullName == "First" and got["c1"].DateAddedUtc == datetime(2026, 1, 1)
    assert got["c2"].DateAddedUtc is None
    assert [(r.FileName, r.Line) for r in bad.collect()] == [("b.csv", 3)]


def test_export_round_trip(spark):
    rows = [(f"c{i}", f"Name, {i}" if i % 3 == 0 else f'Say "{i}"', None if i % 4 == 0 else True,
             datetime(2026, 1, 2, 3, 4, 5, 678000)) for i in range(12)]
    df = spark.createDataFrame(rows, "ContactId string, FullName string, Active boolean, DateAddedUtc timestamp")
    out = os.path.join(tempfile.mkdtemp(prefix="leadlens-export-"), "shards")
    S.write_csv_shards(df.repartition(1), out, shard_size=5)
    files = sorted(glob.glob(os.path.join(out, "*.csv")))
    assert len(files) == 3
    total = 0
    for f in files:
        data = open(f, "rb").read()
        assert data.startswith(b"\xef\xbb\xbfContactId,FullName,Active,DateAddedUtc\r\n")
        assert data.count(b"\xef\xbb\xbf") == 1
        assert data.count(b"\n") == data.count(b"\r\n")
        n = len(S.parse_records(S.decode(data))) - 1
        assert n <= 5
        total += n
    assert total == 12
    back = S.rows_as_written(S.shard_records(S.read_shard_files(spark, out, "Contacts")), df.columns)
    got = {r.ContactId: r for r in back.collect()}
    assert got["c3"].FullName == "Name, 3" and got["c1"].FullName == 'Say "1"'
    assert got["c4"].Active is None and got["c1"].Active == "1"
    assert got["c0"].DateAddedUtc == "2026-01-02T03:04:05.678Z"


def test_a_field_may_be_as_long_as_its_file():
    long = "x" * 200_000
    assert S.parse_records(f'a,"{long}",b\n') == [["a", long, "b"]]
    assert S.parse_records(f'a,"{long}\nnever closed') == [["a", f"{long}\nnever closed"]]


def test_load_counts_every_skipped_record(spark, tmp_path):
    from leadlens.sources.shards import load_table, shard_records

    # Made-up shards: a repeat within and across files, an empty key and a record that is too wide.
    files = [("a.csv", "ContactId,FullName\r\nc1,Ann\r\nc1,Again\r\n,Nobody\r\nc2,Bo,extra\r\n"), ("b.csv", "ContactId,FullName\r\nc1,Later\r\nc3,Cy\r\n")]
    shards = spark.createDataFrame([(n, "Contacts", c.encode()) for n, c in files], "file_name string, entity string, content binary")
    table = load_table(shard_records(shards), "Contacts", str(tmp_path), "Contacts")
    assert sorted((r.ContactId, r.FullName) for r in table.collect()) == [("c1", "Ann"), ("c3", "Cy")]
    (counts,) = spark.read.json(f"{tmp_path}/_reports/Contacts_load_counts").collect()
    assert counts.asDict() == {"Loaded": 2, "Skipped": 4, "WrongWidth": 1, "EmptyKey": 1, "Repeated": 2}


def test_exports_that_fail_the_gate_publish_nothing(spark, data_root, tmp_path, monkeypatch):
    import pytest

    from leadlens import catalog
    from leadlens.operators import quality

    out = f"{tmp_path}/shards"
    assert catalog.export_csv_shards(spark, f"{data_root}/sf0.001", out).count() > 0
    before = sorted(p.name for p in (tmp_path / "shards").iterdir())
    monkeypatch.setattr(quality, "_CONTROL", "[A-Z]")  # a rule that the names break
    with pytest.raises(quality.AuditGateError):
        catalog.export_csv_shards(spark, f"{data_root}/sf0.001", out)
    assert sorted(p.name for p in (tmp_path / "shards").iterdir()) == before


def test_hourly_totals_list_the_message_types(spark, data_root, tmp_path):
    from leadlens import catalog

    landing = f"{data_root}/sf0.001"
    catalog.hourly_totals(spark, landing, "inbound", warehouse_dir=str(tmp_path))
    messages = catalog.tables(spark, landing).messages.where("lower(Direction) = 'inbound' and DateAddedUtc is not null")
    assert {r[0] for r in spark.read.parquet(f"{tmp_path}/MessageTypes").collect()} == {r[0] for r in messages.select("MessageType").distinct().collect()}

"""Value cases of every cleaning rule, including odd inputs."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from leadlens.functions import clean as C

TEXT = [
    ("a\r\nb", "a b"), ("a\tb", "a b"), ("a\x00b", "ab"), ("Café — 🏡", "Café — 🏡"),
    ("  lots   of \n\n space  ", "lots of space"), ("None", None), ("null", None), ("NaN", None),
    ("undefined", None), ("  NULL  ", None), ("", None), (None, None), ("a b", "a b"),
    ("a  b", "a b"), ("　x　", "x"), ("Café", "Café"), ("nullify", "nullify"),
]


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr("v").alias("o")).first()["o"]


@pytest.mark.parametrize("raw,expected", TEXT)
def test_text(spark, raw, expected):
    assert _one(spark, C.clean_text, raw) == expected


def test_text_cap_trims_again(spark):
    assert _one(spark, lambda c: C.clean_text(c, 10), "x" * 50) == "x" * 10
    assert _one(spark, lambda c: C.clean_text(c, 5), "abcd efgh") == "abcd"


def test_plain_columns_are_read_in_place(spark):
    for rule in (C.text_sql, C.id_sql):
        assert rule("v").startswith("CASE WHEN")  # the rule for odd values, which binds them, comes last
    words = "word " * 500_000
    assert _one(spark, C.clean_text, words) == _one(spark, C.clean_text, words[:-1]) == words[:-1]
    assert _one(spark, C.clean_text, "line\n") == "line"
    assert _one(spark, lambda c: C.clean_text(c, 4), "none") is None
    assert _one(spark, C.clean_id, "id\n") == "id"


@pytest.mark.parametrize("raw,expected", [("abc 123", "abc123"), ("abc-123_xyz", "abc-123_xyz"), ("  ", None), ("null", None), ("é-1", "é-1")])
def test_id(spark, raw, expected):
    assert _one(spark, C.clean_id, raw) == expected


@pytest.mark.parametrize("raw,expected", [("+1 (202) 555-1234", "+12025551234"), ("555 0101", "5550101"), ("+", None), ("abc", None), ("1+2", "12"), ("1" * 30, "1" * 20)])
def test_phone(spark, raw, expected):
    assert _one(spark, C.clean_phone, raw) == expected


@pytest.mark.parametrize("raw,expected", [("  John@Example.COM ", "john@example.com"), ("not-an-email", "not-an-email")])
def test_email(spark, raw, expected):
    assert _one(spark, C.clean_email, raw) == expected


@pytest.mark.parametrize("raw,expected", [("true", True), ("yes", True), (" Y ", True), ("False", False), ("no", False), ("0", False), ("", None), ("maybe", None)])
def test_flag(spark, raw, expected):
    assert _one(spark, C.clean_flag, raw) == expected


@pytest.mark.parametrize("raw,expected", [("42", 42), ("42.0", 42), ("-3.9", -3), ("words", None), ("inf", None), ("nan", None), ("1,250", None), ("1e3", 1000), ("99999999999", None)])
def test_int(spark, raw, expected):
    assert _one(spark, C.clean_int, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2026-05-23T03:01:24.444Z", datetime(2026, 5, 23, 3, 1, 24, 444000)),
    ("1779500080557", datetime(2026, 5, 23, 1, 34, 40)),
    ("1779500080", datetime(2026, 5, 23, 1, 34, 40)),
    ("2025-01-09T06:08:41.072+02:00", datetime(2025, 1, 9, 4, 8, 41, 72000)),
    ("2025-02-26 15:35:08", datetime(2025, 2, 26, 15, 35, 8)),
    ("2026-05-23T03:01:24.4445678Z", datetime(2026, 5, 23, 3, 1, 24, 444000)),
    ("0000-00-00", None), ("not a date", None), ("2026-02-30T00:00:00Z", None), ("now", None),
    ("99999999999999999999", None), ("-1779500080557", datetime(1913, 8, 11, 22, 25, 19)),
])
def test_time(spark, raw, expected):
    assert _one(spark, C.clean_time, raw) == expected


@pytest.mark.parametrize("raw,expected", [("2026-05-23T03:01:24Z", date(2026, 5, 23)), ("2026-5-3", None), ("0000-01-01", None), ("junk", None)])
def test_date(spark, raw, expected):
    assert _one(spark, C.clean_date, raw) == expected


def test_list(spark):
    df = spark.createDataFrame(
        [(["a", None, "", "b"],), (None,), ([],), (["null"],), ([" x ", "null", "y"],)], "v array<string>"
    )
    assert [r.o for r in df.select(C.clean_list("v").alias("o")).collect()] == ["a|b", None, None, None, "x||y"]


def test_either(spark):
    df = spark.createDataFrame([(None, "b"), ("", "b"), ("a", "b"), (" ", "b")], "a string, b string")
    assert [r.o for r in df.select(C.clean_text(C.either("a", "b")).alias("o")).collect()] == ["b", "b", "a", None]


def test_usual_values_need_no_lambda(spark):
    """Lambdas are never compiled, so usual times, and a choice between two columns, do without them."""
    times = [  # made-up times: usual ones, impossible ones, other notations
        ("2026-06-01T02:03:04Z", "2026-06-01 02:03:04"), ("2026-06-01T02:03:04.5678Z", "2026-06-01 02:03:04.567"),
        ("2026-02-30T02:03:04Z", None), ("2026-06-01T24:00:00Z", None), ("0000-06-01T02:03:04Z", None),
        (" 2026-06-01T04:03:04+02:00 ", "2026-06-01 02:03:04"), ("1780279384", "2026-06-01 02:03:04"), ("2026-06", None), (None, None),
    ]
    rows = spark.createDataFrame([(a, b, e) for t, e in times for a, b in ((t, "1"), (None, t), ("", t)) if t or a != t], "a string, b string, e string")
    for r in rows.select("a", "b", "e", C.clean_time(C.either("a", "b")).cast("string").alias("got")).collect():
        assert r.got == r.e, r
    for rule in (C.time_sql, C.id_sql, C.text_sql):
        assert rule(C.either("a", "b")).startswith("CASE WHEN")

"""Personal-data finder against plain patterns. All addresses, numbers and keys are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from leadlens.llm.pii import BASE_KINDS, find_spans, luhn, personal_data, personal_data_report, redact, redacted

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text: str) -> list[tuple[str, int, int]]:
    """The base kinds by one pattern each."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (CARD, lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(k, m.start(), m.end()) for k, (p, ok) in checks.items() for m in re.finditer(p, text) if ok(m)]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def base(text: str) -> list[tuple[str, int, int]]:
    return [s for s in find_spans(text) if s[0] in BASE_KINDS]


def test_base_kinds_equal_plain_patterns_on_random_texts():
    rng = random.Random(3)
    parts = ["@", ".", "a", "b-c", "1", "25", "255.", "4111 1111 1111 1111", "+", "+1 (555) 010-9999", " ", "-", "x@y.z", "é", "%", "10.0.0.1", "://", "account "]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert base(text) == plain(text), text


def test_added_kinds():
    text = "See https://example.com/a?b=1. Account no: 12345678, IBAN GB82 WEST 1234 5698 7654 32 OK. password=abc123def"
    assert [(k, text[a:b]) for k, a, b in find_spans(text) if k not in BASE_KINDS] == [
        ("url", "https://example.com/a?b=1"), ("account", "12345678"), ("account", "GB82 WEST 1234 5698 7654 32"), ("secret", "abc123def"),
    ]
    assert redact("write to a.b@example.com or 10.0.0.1") == "write to <email> or <ip>"


def test_long_secrets_are_redacted_whole():
    token = "eyJhbGciOi.J9" * 40  # made up for the test
    assert redact(f"token={token[:500]}, then more") == "token=<secret>, then more"


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a@" * 100_000, "+1" + "(" * 200_000, "1." * 150_000, "a" * 300_000 + "@", "token=" * 50_000):
        find_spans(text)


def test_columns_with_nulls_and_no_rows(spark):
    frame = spark.createDataFrame([(1, None), (2, ""), (3, "a@b.c a@b.c")], "spans int, text string")
    rows = frame.select("spans", personal_data("text").alias("found"), redacted("text").alias("clean")).orderBy("spans").collect()
    assert [len(r.found) for r in rows] == [0, 0, 2]
    assert [r.clean for r in rows] == [None, "", "<email> <email>"]
    assert frame.limit(0).select(personal_data("text")).collect() == []


def test_report_counts_each_kind(spark, tmp_path):
    rows = [(1, "a@b.org, 10.0.0.1 and c@d.org; password: hunter22"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = personal_data_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (2, 1, 0, 0)
    assert first.base_sha256 == hashlib.sha256(b"email:0:7,ip:9:17,email:22:29").hexdigest()
    assert first.spans == "email:0:7,ip:9:17,email:22:29,secret:41:49"
    assert (second.n_email, second.spans, second.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())

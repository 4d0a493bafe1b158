"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from leadlens.llm import search
from leadlens.llm.search import benchmark_documents, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def every_pair(documents: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    """Expected rows by plain loops."""
    held = [(name, Counter(TERM.findall((text or "").translate(SMALL)))) for name, text in documents]
    number, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scored = []
        for name, counts in held:
            score = 0
            for t in {t for t in TERM.findall((text or "").translate(SMALL)) if t in counts}:
                m = 100 - 90 + 90 * counts.total() * number // total
                weight = math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1)))
                score += weight * (1000000000 * counts[t] // (1000 * counts[t] + 8 * m))
            if score > 0:
                scored.append((-score, name is None, name or 0, name))
        found += [(item, rank + 1, name, -score) for rank, (score, _, _, name) in enumerate(sorted(scored)[:k])]
    return found


def given(spark, tmp_path, documents: list[tuple], items: list[tuple]) -> list[tuple]:
    for name, key, rows in (("documents", "doc_id", documents), ("benchmark", "item_id", items)):
        ids, texts = [r[0] for r in rows], [r[1] for r in rows]
        columns = {key: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string()), "block": pa.array(texts, pa.string())}
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return [tuple(r) for r in benchmark_documents(spark, str(tmp_path)).collect()]


def test_equals_scoring_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 64)
    monkeypatch.setattr(search, "BUNDLE", 7)
    draw = random.Random(2)
    words = ["The", "naïve", "Ünter", "x1", "A", "中文", "éa"] + ["".join(draw.choices("abcde", k=3)) for _ in range(80)]
    text = lambda n: draw.choice([" ", "-", "\n", "_"]).join(words[int(len(words) * draw.random() ** 3)] for _ in range(n))
    documents = [(i, text(draw.randrange(1, 60))) for i in range(500)]
    documents += [(600, None), (601, ""), (602, "... !"), (603, "the " * 5000), (None, documents[3][1]), (3, documents[3][1]), (604, documents[3][1])]
    items = [(i, text(draw.randrange(1, 12))) for i in range(25)] + [(30, None), (31, "?"), (32, "absent"), (33, "the the")]
    found = given(spark, tmp_path, documents, items)
    order = lambda r: (r[0], r[1])
    assert sorted(found, key=order) == sorted(every_pair(documents, items), key=order)
    assert len({r[0] for r in found}) == 26


def test_no_documents_and_no_items(spark, tmp_path):
    assert given(spark, tmp_path, [], [(1, "a b")]) == []
    assert given(spark, tmp_path, [(1, None)], [(1, "a b")]) == []
    assert given(spark, tmp_path, [(1, "a b")], []) == []


def test_terms():
    text = "Don't STOP-it ÉCLAIR_9\x00ß·x"
    assert [t.decode() for t in terms(text)] == TERM.findall(text.translate(SMALL))

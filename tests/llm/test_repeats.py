"""Removal of repeated text against a memory of every string met."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadlens.llm import repeats
from leadlens.llm.repeats import borders, documents_without_repeats, suffix_order, without_repeats


def every_string(documents: list[tuple], length: int) -> list[tuple]:
    """Expected id, bytes, removed bytes, stretches and remaining bytes of documents in order."""
    seen, found = set(), []
    for name, text in documents:
        raw = (text or "").encode()
        removed = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            part = raw[i : i + length]
            if part in seen:
                removed[i : i + length] = [True] * length
            seen.add(part)
        spans = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        found.append((name, len(raw), sum(removed), spans, bytes(b for b, r in zip(raw, removed, strict=True) if not r)))
    return found


def made(count: int) -> list[tuple]:
    """Texts that share passages, near and exact copies, periodic texts and odd rows."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randrange(1, 7))) for _ in range(60)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [text(n) for n in (8, 15, 22, 60)]
    texts = []
    for i in range(count):
        parts = [text(draw.randrange(0, 40)), draw.choice(shared)[draw.randrange(5) :], text(draw.randrange(0, 20))]
        texts.append(" ".join(parts) if i % 7 or not texts else draw.choice(texts)[: draw.randrange(50, 500)])
    texts += [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, "é" * 120, texts[5], texts[5], text(3000)]
    return list(enumerate(texts))


def ran(frame) -> list[tuple]:
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in frame.collect()), key=lambda r: (r[0] is None, r[0] or 0))


@pytest.mark.parametrize(("length", "crowd"), [(100, 50_000), (100, 3), (24, 50_000)])
def test_equals_a_memory_of_all_strings(spark, monkeypatch, length, crowd):
    for name, value in (("BLOCK_BYTES", 9000), ("TOGETHER", 3000), ("TRANSFORMED", 8000), ("CROWD", crowd)):
        monkeypatch.setattr(repeats, name, value)
    documents = made(250)
    shuffled = random.Random(1).sample(documents, len(documents))
    frame = spark.createDataFrame([(n, t, "block") for n, t in shuffled], "doc_id long, text string, block string").repartition(3)
    assert ran(without_repeats(frame, length)) == every_string(documents, length)


def test_query_and_odd_ids(spark, tmp_path):
    text = "A passage that is long enough to be found again, as it has more than one hundred bytes of text in its only line."
    for rows in ([(None, text), (3, text), (3, text + "!")], []):
        columns = {"doc_id": pa.array([r[0] for r in rows], pa.int64()), "text": pa.array([r[1] for r in rows], pa.string())}
        pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
        found = [tuple(r) for r in documents_without_repeats(spark, str(tmp_path)).collect()]
        expected = every_string([(3, text), (3, text + "!"), (None, text)] if rows else [], 100)
        assert sorted(found, key=str) == sorted(((*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in expected), key=str)


def test_borders_are_where_suffixes_differ_early():
    data = np.array([*b"abracadabra abracadabra banana bandana abrabanana"], np.uint8)
    for length in (1, 2, 5, 9, 17):
        order = suffix_order(data, length)
        starts = [np.roll(data, -p)[:length].tobytes() for p in order]
        assert starts == sorted(starts)
        assert borders(data[order - 1], length).tolist() == [i == 0 or s != starts[i - 1] for i, s in enumerate(starts)]

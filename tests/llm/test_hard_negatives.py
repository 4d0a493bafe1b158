"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadlens.llm import hard_negatives
from leadlens.llm.hard_negatives import angles, embedding_negatives, runs, score_bounds

SCHEMA = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32())), ("label", pa.int32()), ("rank", pa.string())])


def every_pair(rows: list[dict]) -> list[tuple]:
    """Expected rows of ``embedding_negatives`` by plain loops."""
    kept = []
    for r in rows:
        v = r["embedding"]
        if r["vec_id"] is None or r["label"] is None or v is None or any(x is None or not np.isfinite(x) for x in v):
            continue
        kept.append((r["vec_id"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"], [int(np.floor(256 * float(np.float32(x)))) for x in v]))
    found = []
    for i, (anchor, label, vector) in enumerate(kept):
        if anchor % 100:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, w, strict=False)), n, m) for j, (n, m, w) in enumerate(kept) if j != i)
        for positive, name, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 80 * -positive <= 100 * -r[0] <= 100 * -positive][:5]
            found += [(anchor, name, k + 1, r[1], -positive, -r[0]) for k, r in enumerate(fits)]
    return sorted(found)


def given(spark, tmp_path, rows: list[dict]) -> list[tuple]:
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "embeddings.parquet")
    return sorted(tuple(r) for r in embedding_negatives(spark, str(tmp_path)).collect())


def made(count: int, size: int, spread: float) -> list[dict]:
    """Vectors around ten directions, with ties, copies and odd rows."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(10, size))
    rows = [{"vec_id": i, "embedding": (centres[i % 10] + spread * rng.normal(size=size)).tolist(), "label": int(rng.integers(10))} for i in range(count)]
    for i in range(0, count, 9):
        rows[i]["embedding"] = rows[i // 2]["embedding"]
    rows[3]["embedding"], rows[4]["embedding"], rows[5]["label"] = None, [1.0, None], None
    rows[6]["embedding"], rows[8]["embedding"] = [float("nan")] * size, [0.0] * size
    rows[11]["embedding"] = rows[11]["embedding"][:2]
    rows[12]["vec_id"] = None
    return rows + [rows[100], rows[20]]


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_equals_a_search_over_all_pairs(spark, tmp_path, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)  # several groups of rows
    rows = made(600, 12, spread)
    found = given(spark, tmp_path, rows)
    assert found and found == every_pair(rows)


def test_few_rows_and_none(spark, tmp_path):
    assert given(spark, tmp_path, []) == []
    rows = [{"vec_id": i, "embedding": [1.0 + i / 1000, 0.5], "label": i % 2} for i in range(98, 104)]
    assert given(spark, tmp_path, rows) == every_pair(rows) != []


def test_bounds_hold_every_score_and_exclude_far_runs():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 16))
    vectors = np.round(100 * (np.repeat(centres, 100, axis=0) + 0.05 * rng.normal(size=(400, 16))))
    references = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    turned = angles(vectors, references)
    order, starts = runs(np.zeros(400, int), turned)
    least, most = score_bounds(vectors[:50], turned[:50], vectors[order], turned[order], starts)
    score = vectors[:50] @ vectors[order].T
    assert (least <= np.minimum.reduceat(score, starts, axis=1)).all()
    assert (most >= np.maximum.reduceat(score, starts, axis=1)).all()
    assert (most < score[:, :100].max(axis=1, initial=0)[:, None]).mean() > 0.2  # runs that need no scores

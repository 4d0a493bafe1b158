"""Fingerprints against their definition; links and classes against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from leadlens.llm.components import components
from leadlens.llm.simhash import close_links, fingerprint_of, near_duplicates


def defined(text: str, k: int) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    for text in ("", " \n", "One", "a b c", "a b c d", "É É\xa0x A\x0bB c\x1cd e f g", "to be or not to be " * 40):
        assert fingerprint_of(text, 4) & (2**64 - 1) == defined(text, 4)
    assert fingerprint_of(None, 4) == 0


def classes_by_all_pairs(values: list[int], bits: int) -> dict[int, int]:
    low = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= bits and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


@pytest.mark.parametrize("bits", [1, 4])
def test_links_join_exactly_the_close_fingerprints(spark, bits):
    rng = random.Random(bits)
    values = {0}
    for _ in range(40):
        centre = rng.getrandbits(63)
        for _ in range(rng.choice([1, 3, 6])):
            for b in rng.sample(range(63), rng.randint(0, 5)):
                centre ^= 1 << b
            values.add(centre)
    centre = rng.getrandbits(63)  # a large group of near copies, every pair within four bits
    values |= {centre ^ 1 << a ^ 1 << b for a in range(12) for b in range(a)}
    frame = spark.createDataFrame([(v,) for v in sorted(values)], "print long").repartition(5)
    links = close_links(frame, bits)
    found = {r.a: r.b for r in links.collect()}
    assert all((a ^ b).bit_count() <= bits for a, b in found.items())
    roots = {r.node: r.root for r in components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == classes_by_all_pairs(sorted(values), bits)


def test_every_close_pair_meets():
    from leadlens.llm.simhash import meeting_points

    rng = np.random.default_rng(1)
    for _ in range(300):
        a = int(rng.integers(0, 2**63))
        b = a
        for bit in rng.choice(64, 4, replace=False).tolist():
            b ^= 1 << bit
        keys, rows = meeting_points(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert {r.root for r in components(links).collect()} == {0}


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(5, None), (3, ""), (7, long), (7, long), (9, long + " end"), (None, long), (11, "another text of its own here")]
    frame = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, print int")
    found = sorted(((r.doc_id or -1), r.component_id) for r in near_duplicates(frame).collect())
    assert found == [(-1, 7), (3, 3), (5, 3), (7, 7), (7, 7), (9, 7), (11, 11)]
    assert near_duplicates(frame.limit(0)).count() == 0

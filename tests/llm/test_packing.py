"""Packing: every piece once, no overlap, no gap, and few sequences."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np

from leadlens.llm.packing import combinations, fullest, pack
from leadlens.llm.remembered import read_spec, tokenizer_file


def test_fullest_equals_trying_all_combinations():
    rng = random.Random(6)
    for _ in range(200):
        counts = Counter(rng.choices(range(1, 13), k=rng.randint(1, 7)))
        best = fullest(counts, 20)
        assert all(best[n] <= counts[n] for n in best) and best[max(counts)] > 0
        items = list(counts)
        sums = {
            sum(c) for k in range(1, 8) for c in combinations_with_replacement(items, k)
            if max(counts) in c and sum(c) <= 20 and all(c.count(n) <= counts[n] for n in c)
        }
        assert sum(n * c for n, c in best.items()) == max(sums)


def test_all_counts_are_used_in_few_sequences():
    rng = random.Random(7)
    counts = Counter(min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    found = combinations(counts, 4096)
    used = Counter()
    for chosen, times in found:
        assert sum(n * c for n, c in chosen.items()) <= 4096
        for n, c in chosen.items():
            used[n] += c * times
    assert used == counts
    assert sum(times for _, times in found) <= sum(n * c for n, c in counts.items()) / 4096 * 1.002 + 1


def test_documents_fill_sequences_without_gap(spark):
    from tokenizers import Tokenizer

    spec = read_spec(tokenizer_file("word_bpe_49k.json"))
    rng = random.Random(1)
    texts = [None, "", "one"] + [" ".join(rng.choices(["the", "of", "house", "7"], k=rng.choice([5, 40, 63, 64, 300]))) for _ in range(120)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(5, texts[5], 0), (None, "no id", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = pack(frame, spec, capacity=64).collect()
    taken = defaultdict(list)
    for r in found:
        taken[r.sequence_id].append((r.offset, r.length))
    for parts in taken.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    library = Tokenizer.from_str(spec)
    expected = Counter()
    for i, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for k, s in enumerate(range(0, len(ids), 64)):
            expected[i, k, s, len(ids[s : s + 64]), zlib.crc32(np.array(ids[s : s + 64], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    assert pack(frame.limit(0), spec).count() == 0


def test_a_small_word_memory_gives_the_same_pieces(spark):
    spec = read_spec(tokenizer_file("word_bpe_49k.json"))
    frame = spark.createDataFrame([(i, f"the house {i}, of {i % 7}!" * 20) for i in range(60)], "doc_id long, text string")
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    small, large = (pack(frame, spec, 64, remembered=n).select(*columns) for n in (1_000, 10_000_000))
    assert sorted(small.collect()) == sorted(large.collect())

"""Near-duplicate texts by SimHash fingerprints and anchor points of a covering code.

Two 64-bit fingerprints with at most four differing bits differ in at most one
bit of their first 23, or in at most one of their next 23, or in none of their
last 18. For the 23-bit blocks the code words of the perfect Golay code serve as
anchors: each word lies within three bits of one anchor (the covering radius),
and any word one bit away lies within four bits of it. So each fingerprint goes
to every anchor within radius plus threshold, and every close pair meets at one.
The last 18 bits are their own anchor. Of what lies outside the block at least
one fifth is equal too, which keeps the fingerprints that meet few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.columns import by_batch
from leadlens.llm.components import components, saved

#: The most differing bits for which the anchors meet every pair.
MOST_BITS = 4
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
#: Groups of up to so many fingerprints are compared side by side, larger ones alone.
SMALL_GROUP = 16


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """Bits set in more than half of the hashes of a text's shingles, as a signed number."""
    words = (text or "").encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle_words + 1)
    stops = ends[min(shingle_words, len(words)) - 1 :].tolist()
    of = xxhash.xxh64_intdigest
    hashes = np.fromiter((of(joined[a:b], 42) for a, b in zip(starts[:last].tolist(), stops, strict=True)), np.uint64, last)
    counts = np.zeros(64, np.int64)
    for k in range(0, last, 65536):
        part = hashes[k : k + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int) -> Column:
    """The 64-bit fingerprint of each whole text; zero for a null text or one without words."""
    return by_batch(lambda texts: pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], pa.int64()), "long", text)


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each 12 high and 11 low bits by the generator, and per remainder the
    differences of up to four bits that lead from a word to an anchor (-1: none)."""
    remainder = np.zeros(1 << 12, np.int64)
    for high in range(1 << 12):
        value = high << 11
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= GOLAY << (bit - 11)
        remainder[high] = value
    steps: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            steps[remainder[word >> 11] ^ (word & 2047)].append(word)
    table = np.full((1 << 11, max(map(len, steps))), -1, np.int64)
    for k, found in enumerate(steps):
        table[k, : len(found)] = found
    return remainder, table


def _fifths(rest: np.ndarray, width: int) -> Iterator[np.ndarray]:
    cuts = [round(k * width / 5) for k in range(6)]
    for low, high in zip(cuts, cuts[1:], strict=False):
        yield rest >> np.uint64(low) & np.uint64((1 << high - low) - 1)


def meeting_points(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys at which close fingerprints meet, and for each key the row of its fingerprint."""
    remainder, table = _golay()
    rows, keys, every = [], [], np.arange(len(prints))
    blocks = [(prints & np.uint64(0x7FFFFF), prints >> np.uint64(23), 41)]
    blocks.append((prints >> np.uint64(23) & np.uint64(0x7FFFFF), prints & np.uint64(0x7FFFFF) | prints >> np.uint64(46) << np.uint64(23), 41))
    for k, (word, rest, width) in enumerate(blocks):
        word = word.astype(np.int64)
        steps = table[remainder[word >> 11] ^ (word & 2047)]
        row, column = np.nonzero(steps >= 0)
        anchor = word[row] ^ steps[row, column]
        for fifth, part in enumerate(_fifths(rest, width)):
            rows.append(row)
            keys.append((k * 5 + fifth) << 40 | anchor << 12 | part[row].astype(np.int64))
    last = (prints >> np.uint64(46)).astype(np.int64)
    for fifth, part in enumerate(_fifths(prints & np.uint64((1 << 46) - 1), 46)):
        rows.append(every)
        keys.append((10 + fifth) << 40 | last << 12 | part.astype(np.int64))
    return np.concatenate(keys), np.concatenate(rows)


class _Forest:
    """Links that join what was apart, among the rows of one block."""

    def __init__(self, n: int):
        self.parent = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        apart = self.parent[left] != self.parent[right]
        if not apart.any():
            return
        parent = self.parent
        for a, b in zip(left[apart].tolist(), right[apart].tolist(), strict=True):
            x, y = a, b
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            if x != y:
                parent[max(x, y)] = min(x, y)
                self.links.append((a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def links_within(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal key (rows in order of key) that join all close ones, without listing all pairs."""
    forest, n = _Forest(len(keys)), len(keys)
    left = np.arange(n)
    for step in range(1, SMALL_GROUP):
        left = left[left + step < n]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        forest.join(*(x[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits] for x in (left, left + step)))
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, n))
    for start, size in zip(starts[sizes > SMALL_GROUP].tolist(), sizes[sizes > SMALL_GROUP].tolist(), strict=True):
        group = np.arange(start, start + size)
        # All in the largest class are joined already: only the others still look for partners.
        roots, counts = np.unique(forest.parent[group], return_counts=True)
        for row in group[forest.parent[group] != roots[counts.argmax()]].tolist():
            near = group[np.bitwise_count(prints[group] ^ prints[row]) <= max_bits]
            forest.join(np.full(len(near), row), near)
    found = np.array(forest.links, np.int64).reshape(-1, 2)
    return prints[found[:, 0]], prints[found[:, 1]]


def close_links(prints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """Links that join all distinct fingerprints with at most ``max_bits`` differing bits.

    ``prints`` has one column of distinct 64-bit numbers. A group of near copies
    gives as many links as it has members, not as many as it has pairs.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}")
    name = prints.columns[0]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):  # a fingerprint becomes some sixty rows
                values = batch.column(0).slice(start, 1000).to_numpy(zero_copy_only=False)
                keys, rows = meeting_points(values.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            keys, values = (np.concatenate(x) for x in zip(*parts, strict=True))
            a, b = links_within(keys, values.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows whose last group may go on
        for batch in batches:
            keys, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or held and held[-1][0][-1] != keys[-1]:
                yield linked([*held, (keys[:cut], values[:cut])])
                held = []
            held.append((keys[cut:], values[cut:]))
        if held:
            yield linked(held)

    met = prints.select(name).mapInArrow(spread, "key long, print long").repartition("key").sortWithinPartitions("key", "print")
    return met.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint and class of every row: ``doc_id``, ``print`` and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``max_bits`` differing bits, the row's own included. Rows without words
    share fingerprint zero, which links like any other. Repeated rows stay repeated;
    a null doc_id is never the smallest unless its class holds no other.
    """
    prints = saved(documents.select("doc_id", simhash("text", shingle_words).alias("print")), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(close_links(first.select("print"), max_bits)).select(F.col("node").alias("print"), "root")
    rooted = first.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("print", "component_id")
    return prints.join(classes, "print").select("doc_id", "print", "component_id")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document, over shingles of four words and four bits."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

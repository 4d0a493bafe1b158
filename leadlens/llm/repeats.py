"""Removal of text that repeats earlier text, found on a Burrows-Wheeler transform.

Strings of at least a given length that occur twice need not stand in one place to be
found. Every window of that length belongs to its least 32-byte run by hash value, its
anchor; equal windows have equal anchors. Windows that share one anchor are cut out as a
fragment, fragments of equal anchors meet, and equal fragments count once. On the
transform of the fragments that meet, the borders between suffixes are found by the
length of what they share: a border of length n, extended backwards by every byte before
it, yields those of length n + 1. What has no border when the wanted length is reached
stands in several fragments, and only its earliest place is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.columns import small_batches
from leadlens.llm.components import saved
from leadlens.llm.files import located, new_path, write_file
from leadlens.session import scratch_path

#: Bytes of text in a block, which is one file and one unit of work, and bytes hashed together.
BLOCK_BYTES = 6_000_000
TOGETHER = 400_000
#: Bytes of fragments transformed together, unless one anchor has more.
TRANSFORMED = 1_500_000
#: An anchor with more different fragments than this has its windows compared one by one.
CROWD = 50_000
#: Odd factor of the rolling hash.
FACTOR = 0x9E3779B97F4A7C15

PLACE = "block long, doc long, nth int, start int, length int"


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` bytes."""
    power = lambda n: np.uint64(pow(FACTOR, n, 1 << 64))
    part, size, whole, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if width & size:
            whole = part if whole is None else whole[: len(part) - done] * power(size) + part[done:]
            done += size
        if 2 * size > width:
            break
        part = part[:-size] * power(size) + part[size:]
        size *= 2
    whole = whole ^ whole >> np.uint64(29)
    whole *= np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ whole >> np.uint64(32)


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def fragments_of(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor's hash and fragment's hash of every fragment."""
    raw = b"".join(texts)
    sizes = np.array([*map(len, texts)], np.int64)
    if sizes.max(initial=0) < length:
        return (np.zeros(0, np.int64),) * 5
    begins = np.cumsum(sizes) - sizes
    width = max(1, length * 32 // 100)
    hashes = rolling(np.frombuffer(raw, np.uint8), width)
    anchor = least_of_each(hashes, length - width + 1)
    new = np.ones(len(anchor), bool)
    # The first of equal anchors counts; where it leaves the window, another one follows.
    new[1:] = (anchor[1:] != anchor[:-1]) | (hashes[: len(anchor) - 1] == anchor[:-1])
    new[begins[begins < len(anchor)]] = True
    ends = begins + sizes - length + 1  # behind the last window of each text
    new[ends[(ends > begins) & (ends < len(anchor))]] = True
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(anchor))
    text = np.searchsorted(begins, first, side="right") - 1
    inside = first < ends[text]
    first, count, text = first[inside], count[inside], text[inside]
    of, stops = xxhash.xxh3_64_intdigest, (first + count + length - 1).tolist()
    digest = np.fromiter((of(raw[a:b]) for a, b in zip(first.tolist(), stops, strict=True)), np.uint64, len(first))
    return text, first - begins[text], count, anchor[first].view(np.int64), digest.view(np.int64)


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of a ring of bytes in order of the ``depth`` bytes that start there."""
    have = min(8, depth)
    key = np.zeros(len(data), np.uint64)
    for k in range(have):
        key = key << np.uint64(8) | np.roll(data, -k)
    bits = len(data).bit_length()
    while True:
        order = np.argsort(key)
        if have >= depth:
            return order
        key = key[order]
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
        steps = sorted({min(k * have, depth - have) for k in range(63 // bits)})
        key = np.zeros(len(data), np.uint64)
        for step in steps:
            key = key << np.uint64(bits) | np.roll(rank, -step)
        have += steps[-1]


def borders(last: np.ndarray, length: int) -> np.ndarray:
    """Where neighbouring suffixes share fewer than ``length`` bytes, given the byte before each suffix in order.

    Borders are found in order of what the suffixes at them share. Those that share n bytes
    arise from those that share n - 1: behind such a border, the first suffix with a certain
    byte before it becomes, with that byte, the first of its kind.
    """
    size = len(last)
    by_byte = np.argsort(last, kind="stable")
    extended = np.empty(size, np.int64)  # where a suffix stands with the byte before it
    extended[by_byte] = np.arange(size)
    same = last[by_byte[1:]] == last[by_byte[:-1]]
    before = np.full(size, -1)  # the last place before with the same byte
    before[by_byte[1:][same]] = by_byte[:-1][same]
    found = np.zeros(size + 1, bool)
    found[-1] = True
    new = np.concatenate([[0], np.flatnonzero(~same) + 1])
    found[new] = True
    for _ in range(1, length):
        ends = np.flatnonzero(found)
        width = ends[np.searchsorted(ends, new) + 1] - new
        wide = width > 1
        begin, count = new[wide], width[wide]
        place = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        place = np.concatenate([new[~wide], place[before[place] < np.repeat(begin, count)]])
        new = extended[place]
        new = np.sort(new[~found[new]])
        if not len(new):
            break
        found[new] = True
    return found[:-1]


def repeated_windows(fragments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragment, first window and number of windows of every stretch that also stands earlier.

    Fragments come in order of their places in the corpus.
    """
    data = np.frombuffer(b"".join(fragments), np.uint8)
    sizes = np.array([*map(len, fragments)], np.int64)
    begins = np.cumsum(sizes) - sizes
    order = suffix_order(data, length)
    new = np.flatnonzero(borders(data[order - 1], length))
    whole = np.arange(len(data)) <= np.repeat(begins + sizes - length, sizes)  # windows that lie within one fragment
    earliest = np.minimum.reduceat(np.where(whole[order], order, len(data)), new)
    again = np.zeros(len(data) + 1, bool)
    again[order] = order != np.repeat(earliest, np.diff(new, append=len(data)))
    again[:-1] &= whole
    start = np.flatnonzero(again[:-1] & ~np.concatenate([[False], again[:-2]]))
    stop = np.flatnonzero(again[:-1] & ~again[1:]) + 1
    fragment = np.searchsorted(begins, start, side="right") - 1
    return fragment, start - begins[fragment], stop - start


def _blocks(documents: DataFrame, length: int, folder: str) -> DataFrame:
    """Write texts in files of about ``BLOCK_BYTES``; list files (``path``) and fragments (``anchor``, null for one that repeats within its block)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, names, rows, size = [], [], [], 0

        def closed() -> pa.RecordBatch:
            out = pa.BufferOutputStream()
            pq.write_table(pa.table({"doc_id": pa.array(names, pa.int64()), "text": pa.array(texts, pa.binary())}), out, compression="zstd")
            write_file(path := new_path(folder, ".texts"), out.getvalue().to_pybytes())
            parts, begin, held = [], 0, 0
            for i, text in enumerate(texts):
                held += len(text)
                if held >= TOGETHER or i + 1 == len(texts):
                    nth, *others = fragments_of(texts[begin : i + 1], length)
                    parts.append((nth + begin, *others))
                    begin, held = i + 1, 0
            nth, start, count, anchor, digest = map(np.concatenate, zip(*parts, strict=True))
            doc = np.array([2**63 - 1 if n is None else n for n in names])[nth]
            order = np.lexsort((start, nth, doc, digest, anchor))
            repeats = np.zeros(len(order), bool)
            repeats[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (digest[order[1:]] == digest[order[:-1]])
            whole = lambda values, kind, none: pa.array(np.append(values, 0).astype(kind), mask=np.append(none, True))
            known = np.zeros(len(nth), bool)
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(len(nth) + 1, rows[0])), whole(doc, "i8", known), whole(nth, "i4", known), whole(start, "i4", known),
                whole(count, "i4", known), whole(anchor, "i8", repeats), whole(digest, "i8", repeats), pa.array([None] * len(nth) + [path], pa.string()),
            ], ["block", "doc", "nth", "start", "length", "anchor", "digest", "path"])

        for batch in batches:
            for row, name, text in zip(*batch.columns, strict=True):
                texts.append((text.as_py() or "").encode())
                names.append(name.as_py())
                rows.append(row.as_py())
                size += len(texts[-1])
                if size >= BLOCK_BYTES or len(texts) == 100_000:
                    yield closed()
                    texts, names, rows, size = [], [], [], 0
        if texts:
            yield closed()

    small_batches()
    numbered = documents.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), "text")
    return saved(numbered.mapInArrow(write, f"{PLACE}, anchor long, digest long, path string"), "fragments")


def _sifted(fragments: DataFrame) -> DataFrame:
    """Fragments with ``copy``, whether an equal one stands earlier, and ``different``, how many different ones share the anchor."""
    turn = F.row_number().over(Window.partitionBy("anchor", "digest").orderBy("doc", "block", "nth", "start"))
    different = F.sum((~F.col("copy")).cast("int")).over(Window.partitionBy("anchor"))
    met = fragments.repartition("anchor").withColumn("copy", turn > 1).withColumn("different", different)
    return saved(met.where("copy or different > 1").drop("digest", "path"), "sifted-fragments")


def _texts(path: str) -> pa.Table:
    system, name = located(path)
    with system.open_input_file(name) as file:
        return pq.read_table(file)


def _with_blocks(rows: DataFrame, files: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``work`` makes of each block's texts and of the rows about them."""

    def run(key: tuple, about: pa.Table, file: pa.Table) -> pa.Table:
        return work(about, _texts(file.column("path")[0].as_py()))

    tasks = max(1, min(files.count(), 20_000))
    own = rows.select(*(F.col(c).alias(c) for c in rows.columns)).repartition(tasks, "block")
    return own.groupBy("block").cogroup(files.repartition(tasks, "block").groupBy("block")).applyInArrow(run, schema)


def _pieces(about: pa.Table, texts: pa.Table, length: int) -> Iterator[bytes]:
    """The text of each fragment."""
    text = texts.column("text").combine_chunks()
    places = (about.column(n).to_pylist() for n in ("nth", "start", "length"))
    held, last = b"", None
    for nth, start, count in zip(*places, strict=True):
        if nth != last:
            held, last = text[nth].as_py(), nth
        yield held[start : start + count + length - 1]


def _compared(fragments: DataFrame, length: int) -> DataFrame:
    """Places of the stretches of fragments that also stand earlier."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.sort_by([(n, "ascending") for n in ("doc", "block", "nth", "start")])
            fragment, first, count = repeated_windows(rows.column("text").to_pylist(), length)
            block, nth, start = (rows.column(n).to_numpy()[fragment] for n in ("block", "nth", "start"))
            return pa.RecordBatch.from_arrays([pa.array(block), pa.array(nth), pa.array((start + first).astype("i4")), pa.array(count.astype("i4"))], MARK)

        held: list[pa.Table] = []
        for batch in batches:
            for begin in range(0, len(batch), 2000):
                held.append(pa.Table.from_batches([batch.slice(begin, 2000)]))
                if sum(t.column("text").nbytes for t in held) >= TRANSFORMED:
                    rows = pa.concat_tables(held)
                    cut = int(np.searchsorted(anchors := rows.column("anchor").to_numpy(), anchors[-1]))
                    if cut:  # the last anchor may go on
                        yield found(rows.slice(0, cut))
                    held = [rows.slice(cut)]
        if held:
            yield found(pa.concat_tables(held))

    MARK = ["block", "nth", "start", "length"]
    size = fragments.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    met = fragments.repartition(1 + min(size // (4 * TRANSFORMED), 20_000), "anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(compare, "block long, nth int, start int, length int")


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Every document without the bytes that lie in a string of ``length`` bytes which also starts earlier.

    Earlier is in a document of smaller ``doc_id``, or further ahead in the same one; strings
    may overlap but never cross documents, and all are judged on the texts as given.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and
    ``kept`` (the remaining bytes, which may end within a character). A null text counts as
    empty; rows without an id come last; rows that repeat an id are documents of their own,
    in the order in which they are read; further columns are ignored.
    """
    fragments = _blocks(documents, length, scratch_path(documents.sparkSession, "texts"))
    files = fragments.where(F.col("path").isNotNull()).select("block", "path")
    sifted = _sifted(fragments.where(F.col("anchor").isNotNull()))
    place = "block", "nth", "start", "length"
    marks = fragments.where(F.col("anchor").isNull() & F.col("path").isNull()).select(*place).union(sifted.where("copy").select(*place))

    first = sifted.where("not copy")
    crowded = first.where(F.col("different") > CROWD)

    def cut(about: pa.Table, texts: pa.Table) -> pa.Table:
        about = about.sort_by([("nth", "ascending"), ("start", "ascending")])
        pieces = pa.array(_pieces(about, texts, length), pa.binary())
        return about.select(["block", "doc", "nth", "start", "anchor"]).append_column("text", pieces)

    def windows(about: pa.Table, texts: pa.Table) -> pa.Table:
        """Every window of crowded fragments as a fragment of its own."""
        about = about.sort_by([("nth", "ascending"), ("start", "ascending")])
        each = np.repeat(np.arange(len(about)), about.column("length").to_numpy())
        hashes = [xxhash.xxh3_128_digest(p[k : k + length]) for p in _pieces(about, texts, length) for k in range(len(p) - length + 1)]
        one, two = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
        start = np.concatenate([np.arange(a, a + n) for a, n in zip(*(about.column(c).to_pylist() for c in ("start", "length")), strict=True)])
        block, doc, nth = (about.column(c).to_numpy()[each] for c in ("block", "doc", "nth"))
        columns = [block, doc, nth, start.astype("i4"), np.ones(len(each), "i4"), one, two]
        return pa.table({n: pa.array(np.ascontiguousarray(c)) for n, c in zip(["block", "doc", "nth", "start", "length", "anchor", "digest"], columns, strict=True)})

    near = saved(_with_blocks(first.where(F.col("different") <= CROWD), files, cut, "block long, doc long, nth int, start int, anchor long, text binary"), "met-fragments")
    marks = marks.union(_compared(near, length))
    if not crowded.isEmpty():
        single = _with_blocks(crowded, files, windows, f"{PLACE}, anchor long, digest long")
        marks = marks.union(_sifted(single.withColumn("path", F.lit(None))).where("copy").select(*place))

    def keep(about: pa.Table, texts: pa.Table) -> pa.Table:
        text = texts.column("text").combine_chunks()
        ends = np.cumsum([0, *(len(t.as_py()) for t in text)])
        data = np.frombuffer(b"".join(text.to_pylist()), np.uint8)
        known = about.filter(pc.is_valid(about.column("nth")))
        nth, start, count = (known.column(n).to_numpy() for n in ("nth", "start", "length"))
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, ends[nth] + start, 1)
        np.add.at(change, ends[nth] + start + count + length - 1, -1)
        removed = np.cumsum(change[:-1]) > 0
        gone = np.concatenate([[0], np.cumsum(removed)])
        begins = removed & ~np.concatenate([[False], removed[:-1]])
        inner = ends[:-1][ends[:-1] < ends[1:]]
        begins[inner] = removed[inner]
        spans = np.concatenate([[0], np.cumsum(begins)])
        kept, stops = data[~removed].tobytes(), (ends - gone[ends]).tolist()
        columns = [np.diff(x) for x in (ends, gone[ends], spans[ends])]
        rest = pa.array([kept[a:b] for a, b in zip(stops, stops[1:], strict=False)], pa.binary())
        return pa.table([texts.column("doc_id"), *map(pa.array, columns), rest], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    empty = files.select("block", *(F.lit(None).cast("int").alias(n) for n in place[1:]))  # blocks without repeats have rows too
    return _with_blocks(marks.union(empty), files, keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sizes and digest of every document without passages of 100 bytes or more that stand earlier in the corpus."""
    found = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), 100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

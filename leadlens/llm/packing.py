"""Packing of tokenised documents into sequences, bin by bin with the least slack.

Pieces of equal length are interchangeable, so what has to be packed is a count
for each length, at most one per possible length however large the corpus is.
For every bin a bitset over the reachable sums finds the fullest combination of
available lengths around the longest piece left; the combination is used as often
as the counts allow and removed. Pieces then take the places of their length by rank.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.columns import by_batch
from leadlens.llm.components import saved
from leadlens.llm.remembered import REMEMBERED_BYTES, library_encoder, read_spec, tokenizer_file

#: Pieces of one length are ranked in so many parts, so that a common length is no single task.
PARTS = 32
PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The fullest combination that holds the longest available length, by subset sums in a bitset."""
    longest = max(counts)
    room = capacity - longest
    full, mask, sums, steps = 1 << room, (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length] - (length == longest), room // length), 1
        while left > 0:  # 1, 2, 4, ... copies at once reach every number of copies
            used = min(copies, left)
            steps.append((length, used, sums))
            sums |= sums << used * length & mask
            left, copies = left - used, 2 * copies
        if sums & full:
            break
    chosen, total = Counter({longest: 1}), sums.bit_length() - 1
    for length, used, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += used
            total -= used * length
    return chosen


def combinations(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Combinations of lengths, and how many sequences each fills, until nothing is left."""
    left, found = {n: c for n, c in counts.items() if c}, []
    while left:
        chosen = fullest(left, capacity)
        times = min(left[n] // c for n, c in chosen.items())
        found.append((chosen, times))
        for n, c in chosen.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
    return found


def places(found: list[tuple[Counter, int]]) -> np.ndarray:
    """Rows of length, first rank, first sequence, copies a sequence and offset, by length and rank."""
    rows, ranks, sequence = [], Counter(), 0
    for chosen, times in found:
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((length, ranks[length], sequence, copies, offset))
            ranks[length] += copies * times
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut(texts: pa.Array, spec: str, capacity: int, end_id: int, remembered: int = REMEMBERED_BYTES) -> pa.Array:
    """Pieces of each text's ids with the end id behind them: place, length and check sum."""
    end, found = end_id.to_bytes(4, "little"), []
    for ids in library_encoder(spec, remembered).encode(texts):
        ids += end
        starts = range(0, len(ids) // 4, capacity)
        parts = [ids[4 * s : 4 * (s + capacity)] for s in starts]
        found.append([
            {"piece": k, "start": s, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for k, (s, p) in enumerate(zip(starts, parts, strict=True))
        ])
    kind = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    return pa.array(found, pa.list_(pa.struct(kind)))


def pack(documents: DataFrame, spec: str, capacity: int = 4096, end_id: int = 1, remembered: int = REMEMBERED_BYTES) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut. A null or empty text is one
    piece that holds the end id alone; repeated rows are packed each for itself;
    no rows make no sequences. Only counts by length and part reach the driver.
    ``remembered`` bounds each worker's memory for words, which spares time only.
    """
    pieces = saved(
        documents.select("doc_id", F.explode(by_batch(lambda t: cut(t, spec, capacity, end_id, remembered), PIECES, "text")).alias("p"))
        .select("doc_id", "p.*").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int")),
        "pieces",
    )
    before, totals = np.zeros((capacity + 1, PARTS), np.int64), Counter()
    for row in pieces.groupBy("length", "part").count().collect():
        before[row["length"], row["part"]] = row["count"]
        totals[row["length"]] += row["count"]
    before = np.cumsum(before, axis=1) - before
    table = places(combinations(totals, capacity))
    starts = table[:, 0] << 44 | table[:, 1]

    def place(ranked: pa.Array) -> pa.Array:
        length, part, number = (ranked.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
        rank = before[length, part] + number - 1
        _, first, sequence, copies, offset = table[np.searchsorted(starts, length << 44 | rank, side="right") - 1].T
        turn = rank - first
        columns = [pa.array(sequence + turn // copies), pa.array(offset + turn % copies * length)]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("number", number)
    placed = ranked.withColumn("at", by_batch(place, "struct<sequence_id:long,offset:long>", F.struct("length", "part", "number")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    spec = read_spec(vocabulary or tokenizer_file("word_bpe_49k.json"))
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), spec)

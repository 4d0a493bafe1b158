"""Token ids in compressed shard files that answer questions without being unpacked.

A shard holds its ids as a wavelet matrix: one bit-plane per bit of an id, from
the highest on, each in the order that the planes above it leave (zeros first).
With the number of ones before each block stored beside a plane, the id at any
place, the count of an id before a place and the place of its k-th occurrence
each take one look per plane.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.columns import small_batches
from leadlens.llm.components import saved
from leadlens.llm.files import located, new_path, read_each, write_file
from leadlens.llm.remembered import library_encoder, read_spec, tokenizer_file
from leadlens.session import scratch_path

MAGIC = b"WAVELET1"
#: A new shard is begun after so many ids.
SHARD_IDS = 4_000_000
#: Bits between two stored counts of ones.
BLOCK = 512


class WaveletMatrix:
    """Bit-planes over a sequence of ids, with access, rank and select."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes  # planes: packed bits, lowest bit first, padded to whole blocks
        self.ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(p).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.int64))]) for p in planes]
        self.zeros = [size - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """The matrix of ids below ``2 ** bits``."""
        planes, ids = [], ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in range(bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            packed = np.packbits(ones, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % (BLOCK // 8))))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def all(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").astype(bool)
            earlier = np.empty_like(ids)  # the order in which this plane found the ids
            earlier[~ones], earlier[ones] = ids[:zeros], ids[zeros:] | ids.dtype.type(1 << bit)
            ids = earlier
        return ids.astype(np.uint32)

    def _ones_before(self, level: int, place: int) -> int:
        block, rest = divmod(place, BLOCK)
        start = block * BLOCK // 8
        part = self.planes[level][start : start + rest // 8 + 1]
        whole = int(np.bitwise_count(part[: rest // 8]).sum(dtype=np.int64))
        return int(self.ones[level][block]) + whole + ((int(part[-1]) & (1 << rest % 8) - 1).bit_count() if rest % 8 else 0)

    def access(self, place: int) -> int:
        """The id at a place."""
        found = 0
        for level, plane in enumerate(self.planes):
            one, before = int(plane[place // 8]) >> place % 8 & 1, self._ones_before(level, place)
            found = found << 1 | one
            place = self.zeros[level] + before if one else place - before
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            one = token >> len(self.planes) - 1 - level & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before a place, or at all."""
        if token >> len(self.planes):
            return 0
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def select(self, token: int, k: int) -> int:
        """The place of an id's occurrence number ``k`` (from 0); ``IndexError`` if there are fewer."""
        if not 0 <= k < self.rank(token):
            raise IndexError(k)
        place = self._range(token, self.size)[0] + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> len(self.planes) - 1 - level & 1
            place = self._nth(level, place - self.zeros[level] * one, one)
        return place

    def _nth(self, level: int, k: int, one: int) -> int:
        """The place of one (or zero) number ``k`` in a plane."""
        low, high = 0, self.size
        while high - low > 1:  # the last place before which at most k such bits stand
            middle = (low + high) // 2
            ones = self._ones_before(level, middle)
            low, high = (middle, high) if (ones if one else middle - ones) <= k else (low, middle)
        return low

    def to_bytes(self, extra: dict[str, np.ndarray]) -> bytes:
        """One file: a header, the compressed planes, and named columns of whole numbers."""
        whole = [np.ascontiguousarray(x) for x in (*self.planes, *(np.asarray(v, "<i8") for v in extra.values()))]
        packed = [pa.compress(x, "zstd", asbytes=True) for x in whole]
        parts, columns = packed[: len(self.planes)], packed[len(self.planes) :]
        lengths = dict(zip(extra, map(len, columns), strict=True))
        head = json.dumps({"size": self.size, "planes": [*map(len, parts)], "columns": lengths, "unpacked": [x.nbytes for x in whole]}).encode()
        return b"".join([MAGIC, len(head).to_bytes(4, "little"), head, *parts, *columns])

    @classmethod
    def from_bytes(cls, raw: bytes) -> tuple[WaveletMatrix, dict[str, np.ndarray]]:
        """The matrix and the columns of a file."""
        if raw[:8] != MAGIC:
            raise ValueError("not a shard of token ids")
        place = 12 + int.from_bytes(raw[8:12], "little")
        head, found = json.loads(raw[12:place]), []
        packed = [*head["planes"], *head["columns"].values()]
        for length, size in zip(packed, head.get("unpacked", [None] * len(packed)), strict=True):
            part = raw[place : place + length]
            found.append(zlib.decompress(part) if size is None else pa.decompress(part, size, "zstd", asbytes=True))  # older shards: zlib
            place += length
        n = len(head["planes"])
        columns = {k: np.frombuffer(v, "<i8") for k, v in zip(head["columns"], found[n:], strict=True)}
        return cls(head["size"], [np.frombuffer(p, np.uint8) for p in found[:n]]), columns


def open_shard(path: str) -> tuple[WaveletMatrix, dict[str, np.ndarray]]:
    """A shard's matrix, and ``doc_id``, ``known`` (0 for a null id) and ``length`` of its documents."""
    system, name = located(path)
    with system.open_input_file(name) as file:
        return WaveletMatrix.from_bytes(file.read())


def write_shards(documents: DataFrame, spec: str, folder: str, end_id: int = 1, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Write all documents' ids, each with the end id behind it, in ascending order of doc_id.

    Null ids come first, null texts count as empty and rows that repeat an id
    stand side by side. Returns ``path``, ``number`` (the shards' order), ``ids``
    and ``start`` (ids in all shards before) of each shard; no rows make no shard.
    """
    bits = max(end_id, *json.loads(spec)["model"]["vocab"].values(), *(t["id"] for t in json.loads(spec)["added_tokens"])).bit_length()
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            ids = np.concatenate([np.frombuffer(t, "<u4") for t in texts])
            columns = {"doc_id": [n or 0 for n in names], "known": [n is not None for n in names], "length": [len(t) // 4 for t in texts]}
            write_file(path := new_path(folder, ".wavelet"), WaveletMatrix.build(ids, bits).to_bytes(columns))
            row = [pa.array([x], k) for x, k in ((path, pa.string()), (names[0], pa.int64()), (shard, pa.int64()), (len(ids), pa.int64()))]
            return pa.RecordBatch.from_arrays(row, ["path", "first", "shard", "ids"])

        texts, names, size, shard = [], [], 0, 0
        for batch in batches:
            for name, ids in zip(batch.column("doc_id"), library_encoder(spec).encode(batch.column("text")), strict=True):
                texts.append(ids + end)
                names.append(name.as_py())
                size += len(texts[-1]) // 4
                if size >= shard_ids:
                    yield close()
                    texts, names, size, shard = [], [], 0, shard + 1
        if texts:
            yield close()

    small_batches()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = saved(ordered.mapInArrow(write, "path string, first long, shard long, ids long"), "shards")
    # All rows of an id are in one partition, so first id and place within the partition order the shards.
    order = Window.orderBy("first", "shard")
    return shards.select(
        "path", F.row_number().over(order).alias("number"), "ids",
        F.coalesce(F.sum("ids").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
    )


def read_shards(shards: DataFrame) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start``, ``n_tokens`` and its ids as little-endian 32-bit integers."""

    def read(row: dict) -> Iterator[pa.RecordBatch]:
        matrix, columns = open_shard(row["path"])
        ids, ends = matrix.all().astype("<u4", copy=False), np.cumsum(columns["length"])
        starts = ends - columns["length"]
        for k in range(0, len(ends), 500):
            part = slice(k, k + 500)
            texts = [ids[a:b].tobytes() for a, b in zip(starts[part], ends[part], strict=True)]
            names = pa.array(columns["doc_id"][part], pa.int64(), mask=columns["known"][part] == 0)
            arrays = [names, pa.array(starts[part] + row["start"]), pa.array(columns["length"][part]), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids"])

    return read_each(shards.select("path", "start"), read, "doc_id long, start long, n_tokens long, ids binary")


def token_shards(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token shards, read the files back, and list every document's place and check sum."""
    spec = read_spec(vocabulary or tokenizer_file("word_bpe_49k.json"))
    shards = write_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), spec, scratch_path(spark, "tokens"))
    return read_shards(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Approximate nearest neighbours by cosine with cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform)
turns a unit vector, and the nearest of the signed axes is its hash. Every table
uses two rotations, or one while there are few vectors; a query looks into the cells
that it nearly fell into as well.
Candidates of a cell are compared with all queries that look there, by exact cosine.
A query that meets too few vectors this way is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.components import saved

#: Hash tables, and cells that a query looks into in each. On unclustered vectors of
#: 64 elements this finds about 97 % of the true neighbours.
TABLES = 16
PROBES = 200
#: Axes of each rotation that probing considers.
NEAR_AXES = 20
#: Finds that a task gathers before it drops those that cannot be among the nearest.
GATHERED = 400_000
#: Vectors, and queries, that meet in one cell when queries are compared with all vectors.
BLOCK = 8192
#: Up to so many vectors a table uses one rotation, and a query looks into cells that hold about ``FEW_SEEN``
#: vectors or more: among few, the nearest are hardly nearer than the rest.
FEW = 2048
FEW_SEEN = 128
#: Pairs that are scored at once, quickly and exactly.
PAIRS = 1_000_000
EXACT_PAIRS = 20_000


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform along the last axis, a power of two long."""
    size, rng = vectors.shape[1], np.random.default_rng(seed)
    for _ in range(3):
        vectors = vectors * rng.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), size)
            half *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def axes(vectors: np.ndarray, table: int, rotations: int = 2) -> list[np.ndarray]:
    """Nearness of each vector to every signed axis, for both rotations of a table; a missing second one has a single axis."""
    turned = [rotate(vectors, 2 * table + k) for k in range(rotations)]
    near = [np.concatenate([t, -t], axis=1) for t in turned]
    return near if rotations == 2 else [*near, np.zeros((len(vectors), 1))]


def probes(vectors: np.ndarray, table: int, count: int, rotations: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and second axis of the ``count`` cells nearest to each vector."""
    near, loss = [], []
    for values in axes(vectors, table, rotations):
        best = np.argsort(-values, axis=1, kind="stable")[:, : NEAR_AXES if rotations == 2 else count]
        top = np.take_along_axis(values, best, axis=1)
        near.append(best)
        loss.append((top[:, :1] - top) ** 2)
    width = near[1].shape[1]
    both = (loss[0][:, :, None] + loss[1][:, None, :]).reshape(len(vectors), -1)
    chosen = np.argsort(both, axis=1, kind="stable")[:, :count]
    rows = np.repeat(np.arange(len(vectors)), chosen.shape[1])
    return rows, near[0][rows, chosen.ravel() // width], near[1][rows, chosen.ravel() % width]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, size)


def usable(vector: Column | str) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite element, not all zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # else squares may overflow or vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[bytes]]]:
    """Batches with their vectors, padded by zeros, as unit vectors and as bytes."""
    for batch in batches:
        vectors = np.zeros((len(batch), size))
        for i, v in enumerate(batch.column("vector")):
            vectors[i, : len(v)] = v.values.to_numpy(zero_copy_only=False)
        yield batch, directions(vectors), [v.tobytes() for v in vectors]


FOUND = ["query_id", "id", "score"]


def nearest_of_each(names: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each name, an id that was found several times once."""
    order = np.lexsort((ids, -score, names))
    names, ids, score = names[order], ids[order], score[order]
    new = np.flatnonzero((np.diff(names, prepend=names[:1] - 1) != 0) | (np.diff(ids, prepend=ids[:1] - 1) != 0))
    names, ids, score = names[new], ids[new], score[new]
    starts = np.flatnonzero(np.diff(names, prepend=names[:1] - 1))
    kept = np.arange(len(names)) - np.repeat(starts, np.diff(starts, append=len(names))) < k
    return names[kept], ids[kept], score[kept]


def nearest_there(asking: np.ndarray, names: np.ndarray, there: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of the vectors ``there`` for each query; of equally near ones those with the smallest ids."""
    quick = directions(asking) @ directions(there).T
    last = len(ids) - min(k, len(ids))
    # Rounding may shift both scores of a pair: whatever could be among the nearest is scored exactly.
    margin = 8 * there.shape[1] * np.finfo(float).eps
    rows, columns = np.nonzero(quick >= np.partition(quick, last, axis=1)[:, last, None] - margin)
    parts = [slice(i, i + EXACT_PAIRS) for i in range(0, len(rows), EXACT_PAIRS)]
    score = np.concatenate([cosine(asking[rows[part]], there[columns[part]]) for part in parts])
    return nearest_of_each(names[rows], ids[columns], score, k)


CELLS = "cell long, axis int, id long, vector binary, looks binary"


def nearest(vectors: DataFrame, queries: DataFrame, k: int, tables: int = TABLES, probe: int = PROBES) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each query: ``query_id``, ``id`` and ``score``.

    Both inputs have ``id`` and ``vector`` (array of numbers, all usable). Scores
    are cosines of the original vectors in double precision; of equal ones the
    smaller id is nearer. Shorter vectors count as padded by zeros. Each query gets
    ``k`` vectors, or all if there are fewer.
    """
    sizes = vectors.select(F.size("vector").alias("n"), F.lit(1).alias("stored")).union(queries.select(F.size("vector"), F.lit(0)))
    longest, number = sizes.agg(F.coalesce(F.max("n"), F.lit(1)), F.coalesce(F.sum("stored"), F.lit(0))).first()
    size = max(2, 1 << (longest - 1).bit_length())
    rotations = 2
    if number <= FEW:
        rotations, probe = 1, min(2 * size, max(size // 8, -(-2 * size * FEW_SEEN // max(1, number))))

    def batch(cell: np.ndarray, axis: np.ndarray, ids: pa.Array, vector: list[bytes], looks: list[bytes | None]) -> pa.RecordBatch:
        arrays = [pa.array(cell, pa.int64()), pa.array(axis, pa.int32()), ids, pa.array(vector, pa.binary()), pa.array(looks, pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, ["cell", "axis", "id", "vector", "looks"])

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given, units, raw in _packed(batches, size):
            for table in range(tables):
                first, second = (a.argmax(axis=1) for a in axes(units, table, rotations))
                yield batch(table * 2 * size + first, second, given.column("id"), raw, [None] * len(raw))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given, units, raw in _packed(batches, size):
            for table in range(tables):
                rows, first, second = probes(units, table, probe, rotations)
                order = np.lexsort((first, rows))
                rows, first, second = rows[order], first[order], second[order].astype("<i4")
                cuts = np.flatnonzero(np.diff(rows * 2 * size + first, prepend=-1))
                looks = [part.tobytes() for part in np.split(second, cuts[1:])]
                at = rows[cuts]
                yield batch(table * 2 * size + first[cuts], np.full(len(cuts), -1), given.column("id").take(pa.array(at)), [raw[i] for i in at], looks)

    def dealt(own: int, others: int, asks: bool):
        """Vectors to every row of a grid of cells, queries to every column, so that each pair meets in one cell."""
        axis, looks = (-1, np.zeros(1, "<i4").tobytes()) if asks else (0, None)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for given, _, raw in _packed(batches, size):
                block = given.column("block").to_numpy()
                for other in range(others):
                    cell = block * others + other if asks else other * own + block
                    yield batch(cell, np.full(len(raw), axis), given.column("id"), raw, [looks] * len(raw))

        return lambda frame: frame.select(*wanted, F.pmod(F.xxhash64("id"), F.lit(own)).alias("block")).mapInArrow(deal, CELLS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In order of cell and axis: a cell's queries come first, then its vectors by second axis."""
        cell, names, parts, looks = None, [], [], []
        asking: np.ndarray | None = None
        found, held = [], 0  # a query's finds from all cells of the task, so that few rows are shuffled
        for given in batches:
            cells, second = (given.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            cuts = np.flatnonzero(np.diff(cells, prepend=-1) | np.diff(second, prepend=-2)).tolist()
            for start, stop in zip(cuts, [*cuts[1:], len(cells)], strict=True):
                run = given.slice(start, stop - start)
                if cells[start] != cell:
                    cell, names, parts, looks, asking = cells[start], [], [], [], None
                if second[start] < 0:
                    names += run.column("id").to_pylist()
                    parts.append(_matrix(run.column("vector"), size))
                    looks += [np.frombuffer(x, "<i4") for x in run.column("looks").to_pylist()]
                    continue
                if not names:
                    continue
                if asking is None:
                    asking = np.concatenate(parts)
                    seeks = np.zeros((len(names), 2 * size), bool)
                    seeks[np.repeat(np.arange(len(names)), [*map(len, looks)]), np.concatenate(looks)] = True
                who = np.flatnonzero(seeks[:, second[start]])
                there, ids = _matrix(run.column("vector"), size), run.column("id").to_numpy(zero_copy_only=False)
                for part in np.array_split(who, -(-len(who) * len(ids) // PAIRS)) if len(who) else ():
                    found.append(nearest_there(asking[part], np.array(names)[part], there, ids, k))
                    held += len(found[-1][0])
                if held >= GATHERED:
                    found = [nearest_of_each(*map(np.concatenate, zip(*found, strict=True)), k)]
                    held = len(found[0][0])
                    if 2 * held > GATHERED:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, found[0])], FOUND)
                        found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, nearest_of_each(*map(np.concatenate, zip(*found, strict=True)), k))], FOUND)

    wanted = "id", F.col("vector").cast("array<double>").alias("vector")

    def best(cells: DataFrame) -> DataFrame:
        found = cells.repartition("cell").sortWithinPartitions("cell", "axis").mapInArrow(compare, "query_id long, id long, score double")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return found.distinct().withColumn("place", rank).where(F.col("place") <= k).drop("place")

    def compared(asking: DataFrame, count: int) -> DataFrame:
        rows, columns = max(1, -(-count // BLOCK)), max(1, -(-number // BLOCK))
        return best(dealt(columns, rows, False)(vectors).union(dealt(rows, columns, True)(asking)))

    found = saved(best(vectors.select(*wanted).mapInArrow(stored, CELLS).union(queries.select(*wanted).mapInArrow(asked, CELLS))), "nearest")
    served = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k)
    lonely = saved(queries.join(served, "id", "left_anti"), "lonely-queries")
    count = lonely.count()
    if not count:
        return found
    return found.join(lonely.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(compared(lonely, count))


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows; the same for a pair wherever it stands."""
    a, b = (x / np.abs(x).max(axis=1, keepdims=True) if np.abs(x).max(initial=0) > 1e100 or np.abs(x).max(axis=1).min(initial=1) < 1e-100 else x for x in (a, b))
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def neighbours(rows: DataFrame, asks: Column, k: int) -> DataFrame:
    """For each row for which ``asks`` holds, the ``k`` nearest other rows found, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``rows`` has ``vec_id`` and ``embedding``. Vectors without a direction and rows
    without an id take no part. Equal vectors are searched, and searched for,
    once: of a group only the ``k + 1`` smallest ids can be among anyone's nearest.
    """
    valid = rows.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), asks.alias("asks"))
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    several = valid.dropDuplicates(["id", "vector"]).withColumn("n", first).where(F.col("n") <= k + 1)
    asking = valid.where("asks").select("id", "vector").distinct()
    groups = saved(asking.groupBy("vector").agg(F.min("id").alias("id")), "queries")
    found = nearest(several.select("id", "vector"), groups, k + 1)
    members = asking.join(groups.withColumnRenamed("id", "group"), "vector").select(F.col("id").alias("query_id"), "group")
    others = members.join(found.withColumnRenamed("query_id", "group"), "group").where(F.col("id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return others.select("query_id", rank.alias("rank"), F.col("id").alias("vec_id"), "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)

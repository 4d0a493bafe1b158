"""Hard negatives for contrastive training: near vectors of another class.

Every vector stores its angles to a few reference directions. By the triangle
inequality two vectors enclose at least the difference of their angles to a
reference, and at most the sum. The cosines of both, times the lengths, bound the
score of the pair. Vectors stand in short runs of one class and similar angles; only
where a run's bounds overlap a window of wanted scores are whole-number scores computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.components import saved

#: Reference directions: those of so many vectors, chosen by a hash of their ids.
REFERENCES = 16
#: Vectors, and anchors, that meet in one group.
BLOCK = 8192
#: Neighbouring vectors that share one bound.
RUN = 64
#: Longest vector: scores, and a hundred times a score, must fit into 64 bits.
LONGEST = 2.0**28
#: Widening of angles, far above the rounding of an arc cosine.
SLACK = 1e-6


def _matrix(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """Rows of packed numbers, all of one length."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each vector to each reference direction; a zero vector stands at right angles."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ references.T / np.maximum(lengths, 1e-300), -1, 1))


def runs(labels: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by class, nearest reference and angle to it, and where its runs of one class start."""
    nearest = turned.argmin(axis=1)
    order = np.lexsort((turned[np.arange(len(turned)), nearest], nearest, labels))
    new = np.flatnonzero(np.diff(labels[order], prepend=labels[order[:1]] - 1))
    starts = [np.arange(a, b, RUN) for a, b in zip(new, [*new[1:], len(order)], strict=True)]
    return order, np.concatenate(starts)


def score_bounds(asking: np.ndarray, turned: np.ndarray, vectors: np.ndarray, angle: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any vector of each run, rounded outwards."""
    low, high = np.minimum.reduceat(angle, starts), np.maximum.reduceat(angle, starts)
    least, most = np.zeros((len(asking), len(starts))), np.full((len(asking), len(starts)), np.pi)
    for r in range(angle.shape[1]):
        own = turned[:, r, None]
        least = np.maximum(least, np.maximum(low[:, r] - own, own - high[:, r]))
        most = np.minimum(most, np.minimum(own + high[:, r], 2 * np.pi - own - low[:, r]))
    lengths = np.linalg.norm(vectors, axis=1)
    short, long = np.minimum.reduceat(lengths, starts), np.maximum.reduceat(lengths, starts)
    near, far = np.cos(np.maximum(least - SLACK, 0)), np.cos(np.minimum(most + SLACK, np.pi))
    own = np.linalg.norm(asking, axis=1)[:, None]
    slack = 1 + 1e-9 * own * long
    return np.floor(own * far * np.where(far > 0, short, long) - slack), np.ceil(own * near * np.where(near > 0, long, short) + slack)


def scores(asking: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floating point is exact while no sum can pass 2 ** 53."""
    if np.linalg.norm(asking, axis=1).max() * np.linalg.norm(vectors, axis=1).max() < 2.0**52:
        return (asking @ vectors.T).astype(np.int64)
    return asking.astype(np.int64) @ vectors.astype(np.int64).T


def best_in_windows(anchors: dict, rows: dict, same: bool, k: int) -> tuple[np.ndarray, ...]:
    """For each anchor and each of its windows of scores, at least the ``k`` best rows of the same class, or of others.

    ``anchors`` and ``rows`` hold arrays ``row``, ``label``, ``vector`` and
    ``angle``, rows also ``id``, anchors ``low`` and ``high`` with a column per window.
    Returns anchor, window, row, score.
    """
    order, starts = runs(rows["label"], rows["angle"])
    rows = {name: column[order] for name, column in rows.items()}
    least, most = score_bounds(anchors["vector"], anchors["angle"], rows["vector"], rows["angle"], starts)
    low, high = anchors["low"], anchors["high"]
    best = np.full((*low.shape, k), np.iinfo(np.int64).min)  # the best scores of each window so far, worst first
    found = []
    for run in np.argsort(-most.mean(axis=0), kind="stable"):
        part = slice(starts[run], starts[run + 1] if run + 1 < len(starts) else len(order))
        wanted = np.maximum(low, best[:, :, 0])
        open_ = (most[:, run, None] >= wanted) & (least[:, run, None] <= high)
        who = np.flatnonzero(open_.any(axis=1) & ((anchors["label"] == rows["label"][part.start]) == same))
        if not len(who):
            continue
        score = scores(anchors["vector"][who], rows["vector"][part])
        other = anchors["row"][who, None] != rows["row"][part]
        for window in range(low.shape[1]):
            fits = other & (score >= wanted[who, window, None]) & (score <= high[who, window, None])
            a, r = np.nonzero(fits)
            if not len(a):
                continue
            found.append((who[a], np.full(len(a), window), order[part][r], score[a, r]))
            hit = np.unique(a)
            joined = np.concatenate([best[who[hit], window], np.where(fits[hit], score[hit], np.iinfo(np.int64).min)], axis=1)
            best[who[hit], window] = np.sort(joined, axis=1)[:, -k:]
    if not found:
        return (np.zeros(0, np.int64),) * 4
    anchor, window, row, score = map(np.concatenate, zip(*found, strict=True))
    kept = score >= best[anchor, window, 0]
    return anchor[kept], window[kept], row[kept], score[kept]


def _measured(rows: DataFrame) -> DataFrame:
    """Rows with a number of their own, their vector packed, and their angles to the reference directions."""
    numbered = saved(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    size = numbered.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    chosen = numbered.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("id"), "row").limit(REFERENCES).select("vector").collect()
    references = np.zeros((max(1, len(chosen)), max(1, size)))
    for i, (vector,) in enumerate(chosen):
        references[i, : len(vector)] = vector
    references /= np.maximum(np.linalg.norm(references, axis=1, keepdims=True), 1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((len(batch), references.shape[1]))
            for i, v in enumerate(batch.column("vector")):
                vectors[i, : len(v)] = v.values.to_numpy(zero_copy_only=False)
            fits = np.linalg.norm(vectors, axis=1) < LONGEST
            packed = [pa.array([x.tobytes() for x in part[fits]], pa.binary()) for part in (vectors.astype("<i4"), angles(vectors, references).astype("<f8"))]
            kept = batch.filter(pa.array(fits))
            yield pa.RecordBatch.from_arrays([*(kept.column(n) for n in ("row", "id", "label", "asks")), *packed], MEASURED)

    MEASURED = ["row", "id", "label", "asks", "vector", "angle"]
    return saved(
        numbered.select("row", "id", "label", "asks", "vector").mapInArrow(measure, "row long, id long, label long, asks boolean, vector binary, angle binary"),
        "measured-vectors",
    )


def _best(rows: DataFrame, anchors: DataFrame, same: bool, k: int, blocks: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows of each anchor's windows, from all pairs of a block of rows and a block of anchors."""
    stored, asking = blocks

    def meet(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], t) for n, t in FOUND})
        given = []
        for table in (left, right):
            columns = {n: table.column(n).to_numpy() for n in ("row", "label")}
            given.append(columns | {"vector": _matrix(table.column("vector"), "<i4").astype(float), "angle": _matrix(table.column("angle"), "<f8")})
        given[1] |= {n: np.array(right.column(n).to_pylist(), np.int64) for n in ("low", "high")}
        anchor, window, row, score = best_in_windows(given[1], given[0], same, k)
        columns = [given[1]["row"][anchor], window, left.column("id").to_numpy()[row], score]
        return pa.table({n: pa.array(c, t) for (n, t), c in zip(FOUND, columns, strict=True)})

    FOUND = [("anchor", pa.int64()), ("window", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    here = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    left = rows.select("row", "id", "label", "vector", "angle", here(stored).alias("block"), every(asking).alias("asked"))
    own = (F.col(n).alias(n) for n in ("row", "label", "vector", "angle", "low", "high"))
    right = anchors.select(*own, every(stored).alias("block"), here(asking).alias("asked"))
    met = left.groupBy("block", "asked").cogroup(right.groupBy("block", "asked"))
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    found = met.applyInArrow(meet, "anchor long, window long, id long, score long")
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """For every anchor and each of its nearest rows of the same class, the best rows of other classes that score nearly as high.

    ``rows`` has ``id``, ``label``, ``vector`` (array of whole numbers) and ``asks``
    (whether it is an anchor); further columns are ignored. A score is an inner
    product; equal ones go by smaller id. A negative scores from ``low`` to ``high``
    percent of the positive. Rows with a null in any of these columns, or longer than
    ``LONGEST``, take no part; shorter vectors count as padded by zeros. Rows that
    repeat an id are rows of their own. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    whole = F.forall("vector", lambda x: x.isNotNull())
    measured = _measured(rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector", "asks").dropna().where(whole))
    anchors = measured.where("asks")
    blocks = max(1, -(-measured.count() // BLOCK)), max(1, -(-anchors.count() // BLOCK))

    ends = (F.array(F.lit(x).cast("long")) for x in (-(2**62), 2**62))
    all_scores = anchors.select("*", *(e.alias(n) for e, n in zip(ends, ("low", "high"), strict=True)))
    near = saved(_best(measured, all_scores, True, positives, blocks), "positives")

    # An anchor has at most so many positives; missing ones get a window that no score can meet.
    listed = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))
    known = near.groupBy("anchor").agg(listed.alias("near")).withColumnRenamed("anchor", "row")
    at = lambda i, value, none: F.coalesce(value(F.get("near", F.lit(i))["score"]), F.lit(none).cast("long"))
    lows = F.array(*(at(i, lambda s: F.ceil(s * low / F.lit(100).cast("decimal(3,0)")).cast("long"), 2**62) for i in range(positives)))
    highs = F.array(*(at(i, lambda s: F.floor(s * high / F.lit(100).cast("decimal(3,0)")).cast("long"), -(2**62)) for i in range(positives)))
    asking = anchors.join(known, "row").withColumn("low", lows).withColumn("high", highs)
    far = _best(measured, asking, False, negatives, blocks)

    positive = F.get("near", F.col("window").cast("int"))
    named = asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), "near")
    return far.join(named, "anchor").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with every seventh moved to the next class."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.where(finite("embedding")).select(
        F.col("vec_id").alias("id"), moved.alias("label"), (F.col("vec_id") % 100 == 0).alias("asks"),
        F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(256 * x)).alias("vector"),
    ))


def finite(vector: Column | str) -> Column:
    """Whether a vector and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))

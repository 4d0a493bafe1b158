"""Text quality with a factorisation machine.

A text's features are its hashed words, measures of its structure and its
length. The machine adds to their linear weights a low-rank weight for every
pair of features; by the identity "square of the sum less sum of the squares"
all pairs cost no more time than the features themselves.
"""

from __future__ import annotations

import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.columns import by_batch
from leadlens.llm.language import held_out

#: Buckets of hashed words.
WORDS = 1 << 13
#: Cut points of each structure measure; a feature says between which two a text lies.
CUTS = np.array([0.002, 0.01, 0.03, 0.06, 0.1, 0.2, 0.3, 0.45, 0.6, 0.8])
MEASURES = 12
FEATURES = WORDS + MEASURES * (len(CUTS) + 1)
RANK = 6
#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 8000

_SPACE, _SYMBOLS = [9, 10, 11, 12, 13, 32], [ord(c) for c in "#*$%&|<>{}[]=_~^\\@"]


@lru_cache(maxsize=100_000)
def _bucket(word: bytes) -> int:
    return zlib.crc32(word) % WORDS


def measures(raw: bytes, words: list[bytes], counts: Counter) -> list[float]:
    """Shares from 0 to 1 that describe a text's structure."""
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, n = max(1, len(raw) - int(bytes_[_SPACE].sum())), max(1, len(words))
    letters = max(1, int(bytes_[65:91].sum() + bytes_[97:123].sum()))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        bytes_[65:91].sum() / letters,
        bytes_[48:58].sum() / size,
        bytes_[_SYMBOLS].sum() / size,
        bytes_[ord("!")] / n,
        bytes_[[44, 46, 58, 59, 63]].sum() / n,
        bytes_[128:].sum() / size / 2,
        1 - len(counts) / n,
        1 - pairs / max(1, n - 1),
        max(counts.values(), default=0) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, size / n / 20),
        min(1.0, np.log10(len(raw) + 1) / 6),
    ]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of a text's features: its words share a length of one, each measure has its own."""
    raw = (text or "").encode()
    words = raw.lower().split()
    counts = Counter(words)
    index = np.fromiter(map(_bucket, counts), np.int64, len(counts))
    value = np.fromiter(counts.values(), np.float64, len(counts))
    if len(value):
        value /= np.linalg.norm(value)
    found = np.searchsorted(CUTS, measures(raw, words, counts), side="right")
    structure = WORDS + np.arange(MEASURES) * (len(CUTS) + 1) + found
    return np.concatenate([index, structure]), np.concatenate([value, np.ones(MEASURES)])


class Machine:
    """Weights of a factorisation machine, fitted by adaptive gradient steps."""

    def __init__(self, share: float = 0.5):
        share = min(max(share, 0.001), 0.999)
        self.bias = float(np.log(share / (1 - share)))
        self.linear = np.zeros(FEATURES)
        self.factors = np.random.default_rng(9).normal(0, 0.02, (FEATURES, RANK))

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """Chance that the label is 1."""
        weighted = self.factors[index] * value[:, None]
        pairs = (weighted.sum(axis=0) ** 2 - (weighted**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.linear[index] @ value + pairs, -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = 6, rate: float = 0.05, decay: float = 1e-4) -> Machine:
        """One gradient step a row, in a fixed random order."""
        rng = np.random.default_rng(4)
        seen_linear, seen_factors = np.full(FEATURES, 1e-2), np.full((FEATURES, RANK), 1e-2)
        for _ in range(epochs):
            for i in rng.permutation(len(rows)).tolist():
                index, value = rows[i]
                error = self.score(index, value) - labels[i]
                weighted = self.factors[index] * value[:, None]
                step = error * value + decay * self.linear[index]
                steps = error * value[:, None] * (weighted.sum(axis=0) - weighted) + decay * self.factors[index]
                seen_linear[index] += step**2
                seen_factors[index] += steps**2
                self.linear[index] -= rate * step / np.sqrt(seen_linear[index])
                self.factors[index] -= rate * steps / np.sqrt(seen_factors[index])
                self.bias -= 0.1 * rate * error
        return self


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Machine:
    """A machine fitted on up to ``most`` labelled documents.

    Which ones is decided by a hash of the id, so the choice neither follows the
    order of the table nor changes between runs. Labels that are null or without
    a document teach nothing; with no labels at all every text scores 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )

    def encoded(texts: pa.Array) -> pa.Array:
        found = [features(t.as_py()) for t in texts]
        kind = pa.struct([("index", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))])
        return pa.array([{"index": i, "value": v.astype(np.float32)} for i, v in found], kind)

    rows = (
        documents.select("doc_id", "text").join(chosen, "doc_id")
        .select("doc_id", "quality", by_batch(encoded, "struct<index:array<int>,value:array<float>>", "text").alias("x"))
        .toArrow().sort_by("doc_id")
    )
    known = rows["quality"].to_pylist()
    x = rows["x"].combine_chunks()
    sets = [(np.array(r["index"].values), np.array(r["value"].values, np.float64)) for r in x]
    return Machine(sum(known) / len(known) if known else 0.5).fit(sets, known)


def quality(text: Column | str, machine: Machine) -> Column:
    """Chance from 0 to 1 that a whole text is of good quality; null and empty texts count as empty."""
    bias, linear, factors = machine.bias, machine.linear, machine.factors

    def scores(texts: pa.Array) -> pa.Array:
        fitted = Machine.__new__(Machine)
        fitted.bias, fitted.linear, fitted.factors = bias, linear, factors
        return pa.array([fitted.score(*features(t.as_py())) for t in texts], pa.float64())

    return by_batch(scores, "double", text)


#: Scores from which a document counts as good.
GOOD = 0.3


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; the machine learns from labels of four in five documents."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    machine = fit_quality(documents, labels.where(~held_out("doc_id", 5, 0)))
    scored = documents.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), quality("text", machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))

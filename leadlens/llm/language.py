"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. Three letters in
a row are bound into one vector: the first rotated by two places, the second by
one, the third as it is, multiplied element by element. A text is the sum
(bundle) of its trigrams' vectors, a language the bundle of all its training
texts, and a text belongs to the language with the nearest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.columns import by_batch, small_batches

#: Elements of a vector.
DIMENSIONS = 512
#: Letter classes: 0 is whatever is no letter, 1 to 26 are a to z, the rest share the other letters.
LETTERS = 64
#: What a text without letters gets.
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Class of every code point, and the random vector of every class, rotated by 0, 1 and 2."""
    points = np.arange(0x110000, dtype=np.int64)
    letters = np.fromiter((chr(p).isalpha() for p in range(len(points))), bool, len(points))
    classes = np.where(letters, 27 + points * 7919 % 104729 % (LETTERS - 27), 0).astype(np.int32)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    vectors = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return classes, np.stack([np.roll(vectors, k, axis=1) for k in range(3)])


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's trigrams around a letter, as numbers, and how often each occurs."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = np.concatenate([[0], _letters()[0][points], [0]])
    grams = (symbols[:-2] * LETTERS + symbols[1:-1]) * LETTERS + symbols[2:]
    return np.unique(grams[symbols[1:-1] > 0], return_counts=True)


def bundle(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the trigrams' vectors, each as often as it occurs."""
    vectors, total = _letters()[1], np.zeros(DIMENSIONS)
    for k in range(0, len(grams), 2048):
        part = grams[k : k + 2048]
        bound = vectors[2][part // LETTERS**2] * vectors[1][part // LETTERS % LETTERS] * vectors[0][part % LETTERS]
        total += counts[k : k + 2048].astype(np.float32) @ bound.astype(np.float32)
    return total


def learn_profiles(texts: DataFrame) -> dict[str, list[float]]:
    """Language prototypes from ``text`` and ``lang`` of all given rows, each of length one.

    Rows with a null language or no letters teach nothing. Trigrams are counted
    where the texts are; only one bounded row per language reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                grams, counts = trigrams(text.as_py())
                if len(grams):
                    sums = totals.setdefault(lang.as_py(), np.zeros(LETTERS**3, np.int64))
                    sums[grams] += counts
        for lang, sums in totals.items():
            vector = bundle(np.flatnonzero(sums), sums[sums > 0])
            columns = [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "place", "value"])

    small_batches()
    summed = (
        texts.where(F.col("lang").isNotNull()).select("text", "lang")
        .mapInArrow(count, "lang string, place int, value double")
        .groupBy("lang", "place").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("values"))
    )
    profiles = {}
    for row in summed.collect():
        vector = np.array([v.value for v in row["values"]])
        profiles[row.lang] = (vector / max(np.linalg.norm(vector), 1e-12)).tolist()
    return profiles


def language(text: Column | str, profiles: dict[str, list[float]]) -> Column:
    """Struct of the nearest language (``lang``) and its cosine, at least 0 (``score``).

    A text without letters, null or empty, gets ``und`` and 0, as does every text
    where there are no profiles. Equal cosines go to the first name by alphabet.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names]).reshape(len(names), DIMENSIONS)

    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            grams, counts = trigrams(text.as_py())
            vector = bundle(grams, counts)
            length = np.linalg.norm(vector)
            if not length or not names:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            cosines = matrix @ vector / length
            best = int(cosines.argmax())
            langs.append(names[best])
            scores.append(min(1.0, max(0.0, float(cosines[best]))))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return by_batch(nearest, "struct<lang:string,score:double>", text)


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a row is kept for testing: the check sum of its id falls into ``fold`` (null ids never do)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three of four documents' own labels."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out("doc_id", 4, 2))
    profiles = learn_profiles(documents.where(~F.col("held_out")))
    found = documents.select("doc_id", "held_out", language("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

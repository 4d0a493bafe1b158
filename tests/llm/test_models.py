"""Language profiles and quality machine on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from leadlens.llm.language import bundle, language, learn_profiles, trigrams
from leadlens.llm.quality_model import RANK, Machine, features, fit_quality, quality

WORDS = {"aa": ["ban", "lor", "tis", "mena"], "bb": ["schü", "grün", "wax", "kett"]}


def sample(rng: random.Random, lang: str) -> str:
    return " ".join(rng.choices(WORDS[lang], k=30))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, sample(rng, lang), lang, 0) for i, lang in enumerate(["aa", "bb"] * 40)] + [(90, "x", None, 0), (91, None, "aa", 0)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string, score int")
    profiles = learn_profiles(frame.where("doc_id >= 40"))
    assert sorted(profiles) == ["aa", "bb"] and all(abs(np.linalg.norm(p) - 1) < 1e-9 for p in profiles.values())
    tested = frame.where("doc_id < 40").withColumn("found", language("text", profiles)).collect()
    assert all(r.found.lang == r.lang and 0 < r.found.score <= 1 for r in tested)
    odd = spark.createDataFrame([(None,), ("",), ("12 !!",)], "text string").select(language("text", profiles)["lang"].alias("l"))
    assert {r.l for r in odd.collect()} == {"und"}
    assert learn_profiles(frame.limit(0)) == {}


def test_bundle_of_a_long_text_is_the_sum_of_its_parts():
    grams, counts = trigrams("some letters, " * 5 + "more é letters")
    parts = sum(c * bundle(np.array([g]), np.array([1])) for g, c in zip(grams, counts, strict=True))
    assert np.allclose(bundle(grams, counts), parts)


def test_pairs_by_sum_of_squares_equal_all_pairs():
    machine = Machine()
    machine.linear[:] = 0.1
    index, value = features("a few words, and a few more")
    v = machine.factors[index]
    pairs = sum(v[i] @ v[j] * value[i] * value[j] for i in range(len(index)) for j in range(i))
    expected = 1 / (1 + np.exp(-(machine.bias + 0.1 * value.sum() + pairs)))
    assert machine.factors.shape[1] == RANK and abs(machine.score(index, value) - expected) < 1e-9


def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, sample(rng, "aa") if i % 2 else sample(rng, "aa").upper().replace(" ", "!! "), i) for i in range(200)] + [(500, None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(3, 1), (900, 1), (None, 1), (10, None)], "doc_id long, quality int")
    machine = fit_quality(frame, labels)
    scores = {r.doc_id: r.s for r in frame.select("doc_id", quality("text", machine).alias("s")).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(120, 200)) and 0 <= scores[500] <= 1
    assert fit_quality(frame, labels.limit(0)).score(*features("")) is not None

"""The whole pipeline on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeioustrnhl", k=rng.randint(2, 8))) for _ in range(words)) + "."


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(11)
    texts = [prose(rng, 150) for _ in range(60)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    junk = [(100 + i, prose(rng, 3).upper().replace(" ", "!! ### ") * 40, "en", "s", 0) for i in range(40)]
    rows += junk
    rows += [(200, None, None, None, None), (201, "", "en", "s", 0), (202, "12 34 !!", None, "s", 8)]
    rows += [(300, texts[3], None, "s", 1), (7, texts[7], "en", "s", 1), (None, prose(rng, 120), "en", "s", 1)]
    rows += [(301, prose(rng, 100) + " write to a.b@example.com", "en", "s", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in range(50)] + [(r[0], 0, 0) for r in junk[:30]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = frame, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == frame.columns
        kept[name] = docs.collect()
    ids = lambda name: sorted((r.doc_id if r.doc_id is not None else -1) for r in kept[name])
    assert not {200, 201, 202} & set(ids("language")) and len(ids("language")) == len(rows) - 3
    assert ids("quality") == sorted([-1, *range(60), 7, 300, 301])
    assert ids("near duplicates") == sorted([-1, *range(60), 301])
    assert "a.b@example.com" not in next(r.text for r in kept["personal data"] if r.doc_id == 301)
    assert {r.doc_id: r.text for r in kept["personal data"]}[5] == texts[5]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {None, *range(60), 301}


def test_one_row_of_each_text_stays_whatever_its_id(spark, tmp_path):
    rng = random.Random(12)
    a, b, c, d = (prose(rng, 150) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (None, a), (None, c), (None, c), (3, d), (3, d)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (None, c), (3, d)], key=str)


def test_other_columns_come_back_unchanged(spark, tmp_path):
    rng = random.Random(13)
    rows = [(i, prose(rng, 120), "en", f"f{i}", f"r{i}", i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string, row string, n_words int")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_each, corpus_pipeline.without_personal_data):
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(map(tuple, docs.collect())) == rows


def test_empty_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

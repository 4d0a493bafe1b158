"""Segment-tree encoding against the tokenizers library, on odd and on random texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadlens.llm.bpe import WordBpe, decode_ids, encode_text
from leadlens.llm.remembered import RememberedEncoder, library_encoder, read_spec, tokenizer_file

ODD = [
    None, "", " ", "\n\t ", "Hello, World! it's 3.14", "thation, thation. THATION", "<|endoftext|>x <|ENDOFTEXT|>",
    "J̌ ǰ İstanbul ΣΣ é", "naïve café x\x85y\x1cz", "a" * 5000, "!?" * 700,
    "\U0001F600\U0001F600 ok", "don't'll've", "x" * 64 + " " + "y" * 65, "你好世界", "12345 67",
]


@pytest.fixture(scope="module")
def spec():
    return read_spec(tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def library(spec):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(spec)


def random_texts() -> list[str]:
    rng = random.Random(5)
    parts = ["the", "tion", "er", "é", "ß", "'s", ",", "!!", " ", "  ", "\n", "7", "Q", "́", "|"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 300))) for _ in range(200)]


def test_ids_and_decoded_text_equal_the_library(spark, spec, library):
    texts = ODD + random_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("ids", encode_text("text", spec))
    rows = frame.withColumn("decoded", decode_ids("ids", spec)).orderBy("id").collect()
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == expected, row.text
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_remembered_library_ids_equal_the_library(spec, library):
    texts = [t or "" for t in ODD] + random_texts()
    for remembered in (50, 100_000):
        encoder = library_encoder(spec)
        encoder.remembered = remembered
        for _ in range(2):
            found = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts))]
            assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_memory_stays_bounded_on_texts_without_spaces():
    encoder = RememberedEncoder(lambda chunks: [c * 4 for c in chunks], remembered=500_000)
    long = [f"{i:05}" * 300 + "." * (i % 2) for i in range(2000)]
    short = [f"word{i}, word{i}" for i in range(20_000)]
    for texts in (long, short):
        for k in range(0, len(texts), 500):
            part = pa.array(texts[k : k + 500])
            assert [len(x) for x in encoder.encode(part)] == [4 * len(t.as_py().replace(" ", "")) for t in part]
            held = [*encoder.known.items(), *encoder.before.items()]
            assert sum(len(c) + len(ids) for c, ids in held) < 1_000_000 and len(held) < 6000


def test_repeated_words_are_looked_up_once_a_batch():
    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

        def __getitem__(self, key):
            self.asked += 1
            return super().__getitem__(key)

    encoder = RememberedEncoder(lambda chunks: [c * 4 for c in chunks])
    encoder.known = Counted(encoder.known)
    texts = pa.array(["one two one ", None, "Two\tone " * 1000, ""])
    assert list(encoder.encode(texts)) == [b"one" * 4 + b"two" * 4 + b"one" * 4, b"", (b"two" * 4 + b"one" * 4) * 1000, b""]
    assert encoder.known.asked < 10


def test_parts_of_a_column_get_the_ids_of_their_texts(monkeypatch):
    monkeypatch.setattr("leadlens.llm.remembered.TOGETHER", 100)
    texts = [f"Été{i} B  C{i}\tÉ " * (i % 5) for i in range(60)]
    encoder = RememberedEncoder(lambda chunks: [c * 4 for c in chunks])
    expected = [b"".join(c * 4 for c in t.encode().lower().split()) for t in texts]
    for kind in (pa.string(), pa.large_string()):
        column = pa.array(texts, kind)
        assert list(encoder.encode(column)) == expected
        assert list(encoder.encode(column.slice(7, 40))) == expected[7:47]


def test_short_and_long_words_merge_alike(spec):
    bpe = WordBpe(spec)
    words = [w.encode() for w in ("a", "th", "internationalization", "e" * 64, "nnnnnnnn", "été")]
    assert bpe.merge_short(words) == [bpe.merge_long(w) for w in words]


def test_empty_table_and_clashing_columns(spark, spec):
    frame = spark.createDataFrame([], "text string, ids int")
    assert frame.select("*", encode_text(F.col("text"), spec).alias("ids")).count() == 0

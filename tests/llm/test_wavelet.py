"""Wavelet matrix against plain arrays; shards against the tokenizers library."""

from __future__ import annotations

import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from leadlens.llm.remembered import BETWEEN, library_encoder, read_spec, tokenizer_file
from leadlens.llm.wavelet import MAGIC, WaveletMatrix, read_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 3000])
def test_matrix_answers_like_an_array(size):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 37, size).astype(np.uint32)
    matrix, columns = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 6).to_bytes({"x": np.array([3])}))
    assert columns["x"].tolist() == [3]
    assert matrix.all().tolist() == ids.tolist()
    for place in rng.integers(0, size, 40).tolist() if size else []:
        token = int(ids[place])
        assert matrix.access(place) == token
        assert matrix.rank(token, place) == int((ids[:place] == token).sum())
        assert matrix.select(token, matrix.rank(token, place)) == place
    assert matrix.rank(50) == matrix.rank(99) == 0
    with pytest.raises(IndexError):
        matrix.select(50, 0)


def test_documents_come_back_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    spec = read_spec(tokenizer_file("word_bpe_49k.json"))
    library = Tokenizer.from_str(spec)
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["the", "house", "of", "7!", "été"], k=rng.randint(0, 90))), 1) for i in range(100)]
    rows += [(None, "no id", 1), (200, None, 1), (201, "", 1), (50, rows[50][1], 1), (300, "word " * 50_000, 1)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    shards = write_shards(frame, spec, str(tmp_path / "s"), shard_ids=700)
    found = sorted(read_shards(shards).collect(), key=lambda r: r.start)
    assert shards.count() > 5
    start = 0
    for row, (name, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (name, start, len(ids))
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert read_shards(write_shards(frame.limit(0), spec, str(tmp_path / "n"))).count() == 0


def test_shards_packed_with_zlib_can_still_be_read():
    matrix = WaveletMatrix.build(np.arange(1000) % 37, 6)
    planes, names = [zlib.compress(p.tobytes()) for p in matrix.planes], zlib.compress(np.arange(3).tobytes())
    head = json.dumps({"size": 1000, "planes": [*map(len, planes)], "columns": {"doc_id": len(names)}}).encode()
    for raw in (b"".join([MAGIC, len(head).to_bytes(4, "little"), head, *planes, names]), matrix.to_bytes({"doc_id": np.arange(3)})):
        found, columns = WaveletMatrix.from_bytes(raw)
        assert found.all().tolist() == (np.arange(1000) % 37).tolist() and columns["doc_id"].tolist() == [0, 1, 2]


def test_chunks_encoded_together_get_the_ids_of_each():
    from tokenizers import Tokenizer

    spec = read_spec(tokenizer_file("word_bpe_49k.json"))
    texts = ["12-5 7pm, a1b2 (x)", f"a{BETWEEN}b 3.5 {BETWEEN} 4/5", "<|endoftext|>5 6!"]  # made up for the test
    found = list(library_encoder(spec).encode(pa.array(texts)))
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [Tokenizer.from_str(spec).encode(t, add_special_tokens=False).ids for t in texts]

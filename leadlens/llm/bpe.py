"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

A word starts as one symbol per byte. Each leaf of a segment tree holds the
merge rank of one pair of neighbouring symbols, and the root holds the lowest
rank, leftmost among equals. Merging that pair changes three leaves, so each
step costs a logarithm of the word's length, even for words of a million bytes.

Words repeat, so each worker remembers the ids of the words it met lately
(:mod:`leadlens.llm.remembered`); the trees of all new words of a batch are
built and merged side by side.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.columns import by_batch
from leadlens.llm.remembered import RememberedEncoder, read_spec, tokenizer_file

#: Words of up to so many bytes are merged side by side, longer ones alone.
SHORT_WORD = 64

_NO_PAIR = np.int32(2**31 - 1)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = (b for b in range(256) if b not in printable)
    return [chr(b) for _, b in sorted([(b, b) for b in printable] + [(b, 256 + k) for k, b in enumerate(other)])]


class WordBpe:
    """Encoder and decoder for a lower-case vocabulary with word ends.

    Texts are brought to NFC and lower case, cut by the vocabulary's own split
    pattern (white space is dropped) and merged word by word. The strings of
    special tokens stand for their ids. Decoding joins the tokens' own strings
    by spaces, as the vocabulary names no decoder.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        vocab, end = parsed["model"]["vocab"], parsed["model"]["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in parsed["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for text, number in [*vocab.items(), *self.special.items()]:
            self.tokens[number] = text.encode()
        letters = byte_alphabet()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.final = np.array([vocab[c + end] for c in letters], np.int32)
        pairs = np.array([vocab[a] << 16 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.rank_of = dict(zip(pairs.tolist(), range(len(merges)), strict=True))
        split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, or a value above all ranks."""
        wanted = left.astype(np.int64) << 16 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], _NO_PAIR)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word of 1 to ``SHORT_WORD`` bytes, as little-endian 32-bit integers."""
        found: list[bytes] = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = 2
        while width <= SHORT_WORD:
            chosen = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 2 else 0)))
            for k in range(0, len(chosen), 8192):
                part = chosen[k : k + 8192]
                for i, ids in zip(part.tolist(), self._merge_block([words[i] for i in part], sizes[part], width), strict=True):
                    found[i] = ids
            width *= 2
        return found

    def _merge_block(self, words: list[bytes], sizes: np.ndarray, width: int) -> Iterator[bytes]:
        n = len(words)
        rows = np.arange(n)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        symbol = self.inner[raw]
        symbol[rows, sizes - 1] = self.final[raw[rows, sizes - 1]]
        place = np.arange(width, dtype=np.int32)
        alive = place < sizes[:, None]
        # One spare column on the right takes writes past a word's end.
        after = np.tile(np.append(place + 1, width).astype(np.int32), (n, 1))
        before = np.tile(np.append(place - 1, width).astype(np.int32), (n, 1))
        symbol = np.concatenate([symbol, np.zeros((n, 1), np.int32)], axis=1)
        tree = np.full((n, 2 * width), _NO_PAIR, np.int32)
        here = alive[:, 1:]
        ranks = self.pair_ranks(symbol[:, : width - 1][here], symbol[:, 1:width][here])
        row, col = np.nonzero(here)
        tree[row, width + col] = np.where(ranks == _NO_PAIR, _NO_PAIR, ranks * width + col)
        level = width
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2
        while True:
            rows = rows[tree[rows, 1] != _NO_PAIR]
            if not len(rows):
                break
            best = tree[rows, 1]
            left = best % width
            right = after[rows, left]
            next_one = after[rows, right]
            symbol[rows, left] = self.merged[best // width]
            alive[rows, right] = False
            after[rows, left] = next_one
            before[rows, next_one] = left
            previous = before[rows, left]
            tree[rows, width + right] = _NO_PAIR
            # New ranks of the merged symbol with its right and its left neighbour.
            start = np.concatenate([left, previous])
            twice = np.concatenate([rows, rows])
            stop = np.concatenate([next_one, left])
            real = (start >= 0) & (stop < sizes[twice])
            start, stop, twice = start[real], stop[real], twice[real]
            ranks = self.pair_ranks(symbol[twice, start], symbol[twice, stop])
            tree[rows, width + left] = _NO_PAIR
            tree[twice, width + start] = np.where(ranks == _NO_PAIR, _NO_PAIR, ranks * width + start)
            changed = np.concatenate([rows, rows, twice])
            node = width + np.concatenate([left, right, start])
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[changed, node] = np.minimum(tree[changed, 2 * node], tree[changed, 2 * node + 1])
        ids = symbol[:, :width][alive].astype("<u4").tobytes()
        ends = (4 * np.cumsum(alive.sum(axis=1))).tolist()
        return (ids[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True))

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one word of any length, merged in a tree of its own."""
        n, rank_of, merged = len(word), self.rank_of, self.merged.tolist()
        symbol = [*self.inner[np.frombuffer(word, np.uint8)].tolist()]
        symbol[-1] = int(self.final[word[-1]])
        width = 1 << max(1, (n - 1).bit_length())
        none = (len(merged), 0)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * width)
        for i in range(n - 1):
            rank = rank_of.get(symbol[i] << 16 | symbol[i + 1])
            if rank is not None:
                tree[width + i] = (rank, i)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(leaf: int, value: tuple[int, int]) -> None:
            node = width + leaf
            tree[node] = value
            while node > 1:
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == value:
                    return
                tree[node] = value

        def renew(i: int) -> None:
            j = after[i]
            rank = rank_of.get(symbol[i] << 16 | symbol[j]) if j < n else None
            put(i, none if rank is None else (rank, i))

        while tree[1] is not none and tree[1] != none:
            rank, i = tree[1]
            j = after[i]
            symbol[i], symbol[j] = merged[rank], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            put(j, none)
            renew(i)
            if before[i] >= 0:
                renew(before[i])
        return np.array([s for s in symbol if s >= 0], "<u4").tobytes()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word (bytes of a normal, lower-case piece of the split pattern)."""
        short = [w for w in words if len(w) <= SHORT_WORD]
        found = dict(zip(short, self.merge_short(short), strict=True))
        return [found[w] if w in found else self.merge_long(w) for w in words]

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of each chunk of a text, whatever it holds."""
        parts = [list(self.pieces(c.decode(errors="replace"))) for c in chunks]
        words = list({p for found in parts for p in found if isinstance(p, bytes)})
        ids: dict[bytes | int, bytes] = dict(zip(words, self.encode_words(words), strict=True))
        ids |= {number: number.to_bytes(4, "little") for number in self.special.values()}
        return [b"".join(map(ids.__getitem__, found)) for found in parts]

    def pieces(self, chunk: str) -> Iterator[bytes | int]:
        """Words of a text, and the ids of special tokens whose strings it holds."""
        start = 0
        for mark in self.marks.finditer(chunk):
            yield from self._plain(chunk[start : mark.start()])
            yield self.special[mark[0]]
            start = mark.end()
        yield from self._plain(chunk[start:])

    def _plain(self, text: str) -> Iterator[bytes]:
        if text.isascii():
            text = text.lower()
        else:  # letter by letter: the form of a letter does not depend on its neighbours
            text = "".join(c.lower() for c in unicodedata.normalize("NFC", text))
        return (w.encode() for w in self.words.findall(text))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' strings, joined by spaces, in UTF-8."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(spec: str) -> tuple[WordBpe, RememberedEncoder]:
    bpe = WordBpe(spec)
    return bpe, RememberedEncoder(bpe.encode_chunks)


def encode_text(text: Column | str, spec: str) -> Column:
    """Token ids of each whole text, as little-endian unsigned 32-bit integers.

    ``spec`` is the content of a vocabulary file (:func:`read_spec`). A null or
    empty text has no ids. Runs of a million letters without a space are fine.
    """

    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(_codec(spec)[1].encode(texts), pa.binary())

    return by_batch(ids, "binary", text)


def decode_ids(ids: Column | str, spec: str) -> Column:
    """The text that ids stand for: the tokens' strings joined by spaces; a null counts as no ids."""

    def texts(column: pa.Array) -> pa.Array:
        bpe = _codec(spec)[0]
        return pa.array([bpe.decode(x.as_py() or b"") for x in column], pa.binary()).cast(pa.string())

    return by_batch(texts, "string", ids)


def token_round_trip(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report length and digests of both.

    The digests let two runs, or two tokenizers, be compared without moving any text.
    """
    spec = read_spec(vocabulary or tokenizer_file("word_bpe_49k.json"))
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = documents.select("doc_id", encode_text("text", spec).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids("ids", spec).cast("binary"), 256).alias("decoded_sha256"),
    )

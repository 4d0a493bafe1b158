"""Token ids of whole texts through a memory of the words met lately."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Memory for chunks per worker, roughly, at most twice: those met lately, and those met before them.
REMEMBERED_BYTES = 80_000_000
#: What a remembered chunk takes beside its text and ids, and the longest chunk worth remembering.
ENTRY_BYTES = 170
LONGEST_CHUNK = 100
#: Texts are handled together up to so many bytes.
TOGETHER = 2_000_000
#: Marks that always stand for themselves behind a letter or digit.
MARKS = b".,;:!?"
#: A character that texts hardly hold, put between chunks that are encoded together.
BETWEEN = "\x01"
#: First bytes of accents that may join the letter before them.
_ACCENTS = (b"\xcc", b"\xcd")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_spec(path: str) -> str:
    """The vocabulary file's content, which jobs send to their tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class RememberedEncoder:
    """Encodes whole texts chunk by chunk, a chunk being what stands between white space.

    This suits vocabularies that ignore case and drop white space: there a
    text's ids are those of its chunks, one after the other.
    """

    def __init__(self, encode_chunks: Callable[[list[bytes]], Iterable[bytes]], remembered: int = REMEMBERED_BYTES):
        self.encode_chunks, self.remembered = encode_chunks, remembered
        self.known: dict[bytes, bytes] = {b"": b""}
        self.before: dict[bytes, bytes] = {}
        self.size = 0
        self.marks = dict(zip(MARKS, encode_chunks([bytes([m]) for m in MARKS]), strict=True))

    @staticmethod
    def chunks(texts: pa.Array) -> pa.Array:
        """Each text's chunks, with A-Z in lower case wherever that cannot change the ids; white space at its ends adds empty ones."""
        # Taken as a copy: Arrow's ascii_lower misreads texts that start in the middle of a buffer.
        texts = pc.fill_null(texts.cast(pa.large_string()), "").take(pa.array(np.arange(len(texts))))
        # A capital may not join a following accent where its small letter does,
        # and a special token's string counts only as it is written.
        as_written = reduce(pc.or_, (pc.match_substring(texts.cast(pa.large_binary()), mark) for mark in (b"<|", *_ACCENTS)))
        return pc.ascii_split_whitespace(pc.if_else(as_written, texts, pc.ascii_lower(texts)))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null has none."""
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = (np.flatnonzero(np.diff(size // TOGETHER)) + 1).tolist()
        for start, end in pairwise([0, *cuts, len(texts)]):
            yield from self._together(texts.slice(start, end - start))

    def _together(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text. Arrow finds the distinct chunks, so each is looked up once, however often it occurs."""
        if not len(texts):
            return []
        chunks = self.chunks(texts)
        places = chunks.flatten().cast(pa.large_binary()).dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = [*map(self.known.get, distinct)]
        new = {c for c, ids in zip(distinct, found, strict=True) if ids is None}
        long = [c for c in new if len(c) > LONGEST_CHUNK]
        size = self._bytes(new) - self._bytes(long)
        if self.size + size > self.remembered:
            self.before, self.known, self.size, new = self.known, {b"": b""}, 0, {*distinct}
            long = [c for c in new if len(c) > LONGEST_CHUNK]
            size = self._bytes(new) - self._bytes(long)
        self.size += size
        self._learn(new)
        found = [self.known[c] if ids is None else ids for c, ids in zip(distinct, found, strict=True)]
        ids = pa.array(found, pa.large_binary()).take(places.indices)
        for chunk in long:  # texts without white space would fill the memory
            self.known.pop(chunk, None)
            self.known.pop(chunk[:-1], None)
        # The ids of all texts lie one after the other; a text ends where its last chunk does.
        _, offsets, values = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[chunks.offsets.to_numpy()].tolist()
        raw = memoryview(values or b"")
        return [bytes(raw[a:b]) for a, b in pairwise(ends)]

    @staticmethod
    def _bytes(chunks: Collection[bytes]) -> int:
        return ENTRY_BYTES * len(chunks) + 2 * sum(map(len, chunks))

    def _learn(self, new: set[bytes]) -> None:
        """Bring chunks into ``known``: from the older memory, or encoded without a mark at their end."""
        known, before, marks = self.known, self.before, self.marks
        again = new & before.keys()
        known.update(zip(again, map(before.__getitem__, again), strict=True))
        unknown, marked = [], []
        for chunk in new - again:
            if chunk[-1] in marks and chunk[-2:-1].isalnum():
                marked.append(chunk)
            else:
                unknown.append(chunk)
        bare = {c[:-1] for c in marked}.difference(known).difference(unknown)
        unknown += [c for c in bare if c not in before]
        known.update(zip(unknown, self.encode_chunks(unknown), strict=True))
        for chunk in marked:
            known[chunk] = (known.get(chunk[:-1]) or before[chunk[:-1]]) + marks[chunk[-1]]


@lru_cache(maxsize=2)
def library_encoder(spec: str, remembered: int = REMEMBERED_BYTES) -> RememberedEncoder:
    """An encoder that asks the ``tokenizers`` library for every chunk it does not remember."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    ends_word = np.zeros(tokenizer.get_vocab_size() + 1, bool)
    ends_word[[n for token, n in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(texts: Iterable[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    between = encode([BETWEEN])[0]

    def lines(texts: list[str], joint: str) -> Iterator[tuple[list[str], np.ndarray]]:
        """Texts in lines of a thousand, with each line's ids: asking for every text alone takes longer."""
        parts = [texts[k : k + 1000] for k in range(0, len(texts), 1000)]
        return zip(parts, encode(map(joint.join, parts)), strict=True)

    def encode_chunks(chunks: list[bytes]) -> list[bytes]:
        """Words of letters alone end with their only word-ending token; other chunks get a mark between them."""
        texts = [c.decode(errors="replace") for c in chunks]
        found = dict.fromkeys(texts, b"")
        mixed, single = [t for t in found if not t.isalpha()], []
        for line, ids in lines([t for t in found if t.isalpha()], " "):
            cuts = (4 * np.flatnonzero(ends_word[ids]) + 4).tolist()
            if len(cuts) != len(line):  # a letter of a newer Unicode version, or one that lower case takes apart
                mixed += line
                continue
            raw = ids.tobytes()
            found.update(zip(line, (raw[a:b] for a, b in zip([0, *cuts], cuts, strict=False)), strict=True))
        for line, ids in lines(mixed, f" {BETWEEN} "):
            marks = (4 * np.flatnonzero(ids == between[0])).tolist() if len(between) == 1 else []
            if len(marks) != len(line) - 1:  # a chunk holds the mark itself
                single += line
                continue
            raw = ids.tobytes()
            found.update(zip(line, (raw[a:b] for a, b in zip([0, *(m + 4 for m in marks)], [*marks, len(raw)], strict=True)), strict=True))
        found.update(zip(single, (ids.tobytes() for ids in encode(single)), strict=True))
        return [found[t] for t in texts]

    return RememberedEncoder(encode_chunks, remembered)

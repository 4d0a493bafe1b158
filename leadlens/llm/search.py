"""Ranked lexical search: every document scored for every item of a list.

Documents are inverted in blocks: for each term, the documents of the block that
hold it. Terms have owners by rarity, the rarest first. A bundle of items meets a
block with an empty list of scores and passes the owners one after the other; each
adds what its terms are worth, in whole numbers. Behind the last owner every item
keeps its best documents of the block, and the best of all blocks are the result.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.columns import by_batch, small_batches
from leadlens.llm.components import saved

#: Documents of a block, and items of a bundle on average: both bound what a task holds.
BLOCK = 8192
BUNDLE = 256
#: An owner has the terms that at most this share of all documents hold; one more owner has the rest.
OWNERS = (0.01, 0.1)
#: Size of the table that tells which terms may occur in an item.
MARKS = 1 << 20
#: What separates terms becomes a blank, and A-Z their small letters.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

INVERTED = "block long, term binary, n long, total long, places binary, counts binary, ids array<long>"
SCORED = "block long, bundle int, ids array<long>, lengths binary, cells binary, scores binary"


def terms(text: str | None) -> list[bytes]:
    """A text's terms in order: runs of digits, ASCII letters without case, and characters beyond ASCII."""
    return (text or "").encode().translate(PLAIN).split()


def inverted(documents: DataFrame, marks: bytes) -> DataFrame:
    """Blocks of documents, as a row for each marked term and one without a term for the documents themselves.

    A term's row has ``n``, the documents that hold it, their ``places`` in the block and
    ``counts`` of the term. The other row has all ``ids``, the number of terms of each
    as ``counts``, their ``total``, and as ``n`` the documents that have any.
    """

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[array, array]] = {}
        ids, lengths, first = [], array("i"), None

        def closed() -> pa.RecordBatch:
            rows = [{"block": first, "n": sum(n > 0 for n in lengths), "total": sum(lengths), "counts": lengths.tobytes(), "ids": ids}]
            rows += [{"block": first, "term": t, "n": len(p), "places": p.tobytes(), "counts": c.tobytes()} for t, (p, c) in held.items()]
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for row, name, text in zip(*batch.columns, strict=True):
                first = row.as_py() if first is None else first
                words = terms(text.as_py())
                for term, count in Counter(words).items():
                    if marks[zlib.crc32(term) % MARKS]:
                        if term not in held:
                            held[term] = array("H"), array("i")
                        held[term][0].append(len(ids))
                        held[term][1].append(count)
                ids.append(name.as_py())
                lengths.append(len(words))
                if len(ids) == BLOCK:
                    yield closed()
                    held, ids, lengths, first = {}, [], array("i"), None
        if ids:
            yield closed()

    whole, packed = pa.int64(), pa.binary()
    schema = pa.schema([("block", whole), ("term", packed), ("n", whole), ("total", whole), ("places", packed), ("counts", packed), ("ids", pa.list_(whole))])
    small_batches()
    numbered = documents.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), "text")
    return saved(numbered.mapInArrow(invert, INVERTED), "inverted-documents")


def add_scores(state: dict, offers: list[dict], slots: int, number: int, total: int) -> np.ndarray:
    """Scores of each item and document of a block, with what one owner's terms add.

    ``number`` documents have terms, ``total`` in all.
    """
    lengths = np.frombuffer(state["lengths"], "<i4").astype(np.int64)
    scores = np.zeros(slots * len(lengths), np.int64)
    scores[np.frombuffer(state["cells"], "<i4")] = np.frombuffer(state["scores"], "<i8")
    scores = scores.reshape(slots, len(lengths))
    damping = 10 + 90 * lengths * number // total
    for offer in offers:
        places, counts = np.frombuffer(offer["places"], "<u2"), np.frombuffer(offer["counts"], "<i4").astype(np.int64)
        worth = offer["weight"] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[places]))
        for slot in offer["slots"]:
            scores[slot, places] += worth
    return scores


def best_of(scores: np.ndarray, ids: list[int | None], k: int) -> Iterator[tuple[int, int, int]]:
    """Slot, place and score of the ``k`` highest scores above 0 of each item; equal ones by id, nulls last."""
    order = np.array([2**63 - 1 if i is None else i for i in ids], np.int64)
    for slot, row in enumerate(scores):
        least = np.partition(row, -k)[-k] if len(row) > k else 1
        places = np.flatnonzero(row >= max(1, least))
        for place in places[np.lexsort((order[places], -row[places]))][:k]:
            yield slot, int(place), int(row[place])


def ranked(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    further columns are ignored. Null and empty texts have no terms: such items get no
    rows, such documents do not count. Equal scores go by ascending doc_id, nulls last.
    Rows that repeat an id are documents, or items, of their own.
    """
    listed = by_batch(lambda texts: pa.array([sorted(set(terms(t.as_py()))) for t in texts], pa.list_(pa.binary())), "array<binary>", "text")
    named = saved(items.select(F.monotonically_increasing_id().alias("item"), "item_id", listed.alias("terms")), "items")
    bundles = max(1, -(-named.count() // BUNDLE))
    bundle = F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int")
    placed = named.withColumn("bundle", bundle).withColumn("slot", F.row_number().over(Window.partitionBy("bundle").orderBy("item")) - 1)
    placed = saved(placed, "bundled-items")
    wanted = placed.select("bundle", "slot", F.explode("terms").alias("term"))

    marks = bytearray(MARKS)
    for (place,) in wanted.select((F.crc32("term") % MARKS).cast("int")).distinct().toLocalIterator():  # at most MARKS numbers
        marks[place] = 1
    blocks = inverted(documents, bytes(marks))
    whole, held = blocks.where(F.col("term").isNull()), blocks.where(F.col("term").isNotNull())
    number, total = whole.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    slots = placed.agg(F.coalesce(F.max("slot"), F.lit(0))).first()[0] + 1

    spread = held.groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * number + 2) / (2.0 * F.col("df") + 1)))
    owner = sum(((F.col("df") > share * number).cast("int") for share in OWNERS), F.lit(0))
    asked = wanted.groupBy("bundle", "term").agg(F.collect_list("slot").alias("slots"))  # no more than a bundle has items
    asked = saved(asked.join(spread, "term").select("bundle", "term", "slots", owner.alias("owner"), weight.alias("weight")), "asked-terms")

    def at_owner(number_of_owner: int, finish: Callable[[dict, np.ndarray], pa.Table], schema: str, states: DataFrame) -> DataFrame:
        def visit(key: tuple, state: pa.Table, offers: pa.Table) -> pa.Table:
            (row,) = state.to_pylist()
            return finish(row, add_scores(row, offers.select(["places", "counts", "weight", "slots"]).to_pylist(), slots, number, total))

        offers = held.join(asked.where(F.col("owner") == number_of_owner), "term")
        offers = offers.select(F.col("block").alias("block"), "bundle", F.col("places").alias("places"), F.col("counts").alias("counts"), "weight", "slots")
        return states.groupBy("block", "bundle").cogroup(offers.groupBy("block", "bundle")).applyInArrow(visit, schema)

    def carried(row: dict, scores: np.ndarray) -> pa.Table:
        cells = np.flatnonzero(scores)
        row |= {"cells": cells.astype("<i4").tobytes(), "scores": scores.ravel()[cells].tobytes()}
        return pa.Table.from_pylist([row], pa.schema([
            ("block", pa.int64()), ("bundle", pa.int32()), ("ids", pa.list_(pa.int64())),
            ("lengths", pa.binary()), ("cells", pa.binary()), ("scores", pa.binary()),
        ]))

    def chosen(row: dict, scores: np.ndarray) -> pa.Table:
        rows = [{"bundle": row["bundle"], "slot": s, "doc_id": row["ids"][p], "score": n} for s, p, n in best_of(scores, row["ids"], k)]
        return pa.Table.from_pylist(rows, pa.schema([("bundle", pa.int32()), ("slot", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    none = F.lit(b"")
    every = F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)))
    states = whole.where("n > 0").select("block", every.alias("bundle"), "ids", F.col("counts").alias("lengths"), none.alias("cells"), none.alias("scores"))
    for i in range(len(OWNERS)):
        states = at_owner(i, carried, SCORED, states)
    found = at_owner(len(OWNERS), chosen, "bundle int, slot int, doc_id long, score long", states)

    rank = F.row_number().over(Window.partitionBy("bundle", "slot").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    first = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return first.join(placed.select("bundle", "slot", "item_id"), ["bundle", "slot"]).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

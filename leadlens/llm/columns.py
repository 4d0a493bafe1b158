"""Column functions that run over Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

#: Bytes of input that a function gets at once, roughly.
SLICE_BYTES = 2_000_000
#: Bytes of an Arrow batch that Spark sends to a worker.
BATCH_BYTES = 8_000_000


def small_batches() -> None:
    """Bound the session's Arrow batches: whole texts are large, and each batch is held several times."""
    name, spark = "spark.sql.execution.arrow.maxBytesPerBatch", SparkSession.active()
    if int(spark.conf.get(name).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(name, str(BATCH_BYTES))


def by_batch(function: Callable[[pa.Array], pa.Array], kind: str | DataType, column: Column | str) -> Column:
    """The column that ``function`` makes of each Arrow batch of ``column``.

    Spark bounds a batch by rows and by bytes; it is worked on in slices of about
    ``SLICE_BYTES``, so memory does not grow with a partition. Other columns of
    the table never reach Python.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            step = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
            for start in range(0, max(1, len(batch)), step):
                yield function(batch.slice(start, step))

    small_batches()
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)(column)

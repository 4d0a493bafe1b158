"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from leadlens.llm.columns import small_batches


def located(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path)


def new_path(folder: str, ending: str) -> str:
    """A name that no other task, and no other attempt at the same task, will use.

    Jobs list the files they made in a table, which holds those of one attempt a
    task; what a lost attempt left behind is never read.
    """
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{ending}"


def write_file(path: str, content: bytes) -> None:
    """Write one whole file, with the folders above it."""
    system, name = located(path)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(name, compression=None) as out:
        out.write(content)


def read_each(files: DataFrame, read: Callable[[dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """The rows that ``read`` makes of each row of ``files``, a file or so to a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from read(row)

    small_batches()
    return files.repartition(max(1, min(files.count(), 20_000))).mapInArrow(run, schema)

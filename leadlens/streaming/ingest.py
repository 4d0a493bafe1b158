"""Resumable stream ingest of landed records.

Landed record files are read as a file stream (one or more extraction runs
per micro-batch, files taken in arrival order).  Each micro-batch is merged
into its table by ``foreachBatch``: messages append-only, conversations by
upsert.  The stream's checkpoint makes a stop and restart resume after the
last committed batch, and a restart with nothing new is a no-op.  Batches are
named by stream and number: a replayed batch changes nothing, and a stream with
a new checkpoint, which counts from zero again, adds to what is there.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.normalize import normalize_conversations, normalize_messages
from leadlens.operators.stored import StoredTable
from leadlens.session import scratch_path
from leadlens.sources.landed import RAW_SCHEMAS, current_rows


def _stream(spark: SparkSession, path: str, entity: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(RAW_SCHEMAS[entity])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name that stays the same when a batch is replayed, and that no other checkpoint's batch has."""
    stream = spark.read.schema("id string").json(f"{checkpoint}/metadata").first().id
    return f"{stream}-{batch_id}"


def newest_run(batch: DataFrame, table: StoredTable) -> int | None:
    """The newest run among a batch and what the table holds, from which a refresh goes on."""
    return max((run for run in (batch.agg(F.max("run_id")).first()[0], table.last_run()) if run is not None), default=None)


def stream_ingest_messages(
    spark: SparkSession,
    landing_path: str,
    conversations_raw: DataFrame,
    table_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StoredTable:
    """Append new message ids from landed message files to the Messages table.

    ``conversations_raw`` supplies each message's parent conversation (as
    of the message's run) for ids the message record lacks.
    """
    table = StoredTable(spark, table_root)

    @cache
    def parents() -> DataFrame:
        """What messages take from conversations, written once for all batches, and only if there is one."""
        held = current_rows(conversations_raw, by_run=True)
        held = held.select(F.col("_key").alias("id"), "contactId", "locationId", "run_id", "landing_file", "record_pos")
        path = scratch_path(spark, "parents")
        held.write.parquet(path)
        return spark.read.schema(held.schema).parquet(path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        talking = batch.select(F.col("page_conversation_id").alias("id")).distinct()
        rows = normalize_messages(batch, parents().join(talking, "id", "left_semi"))
        table.append(rows, "MessageId", batch_name(spark, checkpoint, batch_id), newest_run(batch, table))

    query = (
        _stream(spark, landing_path, "message", files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def stream_upsert_conversations(
    spark: SparkSession,
    landing_path: str,
    table_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StoredTable:
    """Upsert each batch of landed conversation files into Conversations."""
    table = StoredTable(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = normalize_conversations(batch)
        table.upsert(rows, "ConversationId", batch_name(spark, checkpoint, batch_id), newest_run(batch, table))

    query = (
        _stream(spark, landing_path, "conversation", files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table

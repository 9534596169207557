"""Shared pieces of the streaming jobs: file-stream sources, idempotent micro-batch sinks, runs.

Sinks are written from ``foreachBatch`` into one folder per micro-batch id with overwrite mode.
When a query restarts from its checkpoint and re-runs an unfinished batch, that batch's folder is
rewritten rather than appended to, so output is exactly once. Readers read the whole sink folder
(the ``batch_id`` partition column tells the batches apart).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseflow.schema import SCHEMAS
from caseflow.sources.storage import shared_folder

BATCH = "batch_id"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table, one file or a folder of part files, as a stream; new part files are picked up."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root}/{name}.parquet*")


def batch_path(out_dir: str, output: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/{output}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, out_dir: str, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows of one output; re-running the batch replaces them."""
    df.write.mode("overwrite").parquet(batch_path(out_dir, output, batch_id))


def run_folder(spark: SparkSession, job: str, run_dir: str | None = None) -> str:
    """The folder that holds a streaming job's output and checkpoint.

    A run given the folder of an earlier one continues where that one stopped. Without one it
    starts afresh in a new folder under the shared one.
    """
    return (run_dir or f"{shared_folder(spark)}/streams/{job}-{uuid.uuid4().hex}").rstrip("/")


def run_to_end(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop (restartable from checkpoint)."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query

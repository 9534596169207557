"""Reliable cuts of a plan, so that a lost executor costs a re-read and not a re-run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from caseflow.session import checkpoint_dir

_temporary: ContextVar[str | None] = ContextVar("temporary_tables", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which all executors share.

    A local session without one gets a folder of its own.
    """
    if not checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caseflow-checkpoints-"))
    return checkpoint_dir(spark)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Tables stored inside this block are removed at its end, also if it fails.

    They lie in a new folder of their own, and only that is removed. Write what must outlive them;
    the block gets a function that does so, and otherwise works like `stored`.
    """
    folder = f"{shared_folder(spark)}/temporary-{uuid.uuid4()}"
    around = _temporary.get() or shared_folder(spark)
    outer = _temporary.set(folder)
    try:
        yield lambda df: _written(df, around)
    finally:
        _temporary.reset(outer)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def leaves_only_outputs(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a job (spark, ...) whose result is a written table: its intermediate tables go when it ends."""

    @wraps(job)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        with temporary_tables(spark):
            return job(spark, *args, **options)

    return run


def _written(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as a new table in `folder` and return the stored rows."""
    path = f"{folder}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as a Parquet table to the shared folder and return the stored rows.

    Outside of `temporary_tables` the tables stay there, as later results may read them; clear the
    folder when no job runs.
    """
    return _written(df, _temporary.get() or shared_folder(df.sparkSession))


class Landing:
    """The output folder of one run of a job: one Parquet table for each name.

    Without a folder of its own, a run gets a new one under the shared folder. Nothing is ever
    overwritten; a name that exists already is an error.
    """

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.folder = (out_dir or f"{shared_folder(spark)}/jobs/{job}-{uuid.uuid4()}").rstrip("/")

    def write(self, name: str, df: DataFrame, *partitions: str) -> DataFrame:
        """Write one table and return its stored rows, with their columns in the order of `df`."""
        df.write.partitionBy(*partitions).parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}").select(df.columns)

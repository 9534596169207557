"""Scans of the stored tables with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseflow.schema import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file does not have the declared column names and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no schema inference, no footer merge)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def verify_schema(spark: SparkSession, root: str, name: str) -> None:
    """Raise SchemaMismatch when the file's own schema differs from the declared one.

    Only the Parquet footer is read; nullability is not compared because Parquet writers mark
    every column optional.
    """
    found = _shape(spark.read.parquet(table_path(root, name)).schema)
    declared = _shape(SCHEMAS[name])
    if found != declared:
        raise SchemaMismatch(f"{name}: stored {found} but declared {declared}")


class Tables:
    """Lazily scanned tables of one snapshot folder, by name (``t.incidents``, ``t["users"]``).

    Each attribute is a lazy DataFrame; nothing is read until an action runs, and Catalyst
    prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)

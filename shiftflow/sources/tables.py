"""Stored tables as Parquet folders.

A store is a folder holding one Parquet dataset per table, named
``<table>.parquet``. The same reader serves a folder of single Parquet files.
Appends add files to a table, which Spark commits atomically per write, so a
stopped job never leaves half of a write visible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shiftflow import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "shifts": schemas.SHIFTS,
    "breaks": schemas.BREAKS,
    "allowances": schemas.ALLOWANCES,
    "award_interpretations": schemas.AWARDS,
    "kpi_history": schemas.KPI_HISTORY,
    "shift_deletions": schemas.SHIFT_DELETIONS,
    "shift_feed": schemas.LANDED,
    "feed_pages": schemas.FEED_PAGES,
    "feed_archive": schemas.FEED_PAGES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under its declared schema (no inference, no full listing of types)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base, name))


@dataclass(frozen=True)
class Tables:
    """The four stored tables, passed between steps as one immutable group."""

    shifts: DataFrame
    breaks: DataFrame
    allowances: DataFrame
    award_interpretations: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(name, self.get(name)) for name in schemas.TABLE_ORDER]

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {name: self.get(name) for name in schemas.TABLE_ORDER}
        values.update(changes)
        return Tables(**values)


def read_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(*(read_table(spark, base, name) for name in schemas.TABLE_ORDER))


class TableStore:
    """A writable store of Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def read_tables(self) -> Tables:
        return read_tables(self.spark, self.root)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; one committed write per call, raising on failure."""
        df.write.mode("append").parquet(self.path(name), compression="zstd")

    def create(self, name: str, df: DataFrame) -> None:
        """Write a new table; fails if the table already exists (nothing is replaced)."""
        df.write.mode("errorifexists").parquet(self.path(name), compression="zstd")

"""Parquet tables under one root folder, partitioned by year where it matters.

* ``overwrite`` replaces a whole table, schema included.
* ``replace_partition`` replaces one partition value only. Rows carrying any
  other value fail the write job before anything is committed; Spark's
  dynamic partition overwrite stages the new files and swaps in only the
  partition written, so other years are never touched. Empty input clears
  the partition.
* ``append`` adds files and never rewrites earlier ones.

Tables are read with an explicit schema, so an empty table, or one that was
never written, reads as zero rows of the right shape.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class PartitionMismatch(ValueError):
    """Rows for another partition were offered to a single-partition replace."""


def _struct(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, table: str | None = None) -> DataFrame:
    """The Parquet table at ``path``, or zero rows if nothing was ever written there.

    ``table`` is the folder of the whole table where ``path`` is one partition of it.
    """
    try:
        return spark.read.schema(_struct(schema)).option("basePath", table or path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _struct(schema))


def in_partition(df: DataFrame, column: str, value, marker: str) -> DataFrame:
    """``df`` with ``column`` as a constant; reading it fails with ``marker`` if a row has another value or null.

    Spark sorts rows by the partition column before it writes them, unless that is a constant.
    """
    own = F.when(F.col(column) == F.lit(value), F.lit(True)).otherwise(F.raise_error(F.lit(marker)).cast("boolean"))
    return df.where(own).withColumn(column, F.lit(value).cast(df.schema[column].dataType))


class TableStore:
    """Named Parquet tables below ``root`` (a folder every executor can reach)."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, spark: SparkSession, name: str, schema: StructType | str | None = None, required: bool = False) -> DataFrame:
        """The whole table.

        A table that was never written reads as zero rows when ``schema`` is
        given, unless it is ``required``; every other failure is raised.
        """
        if schema is None or required:
            return (spark.read if schema is None else spark.read.schema(_struct(schema))).parquet(self.path(name))
        return read_or_empty(spark, self.path(name), schema)

    def scan_partition(self, spark: SparkSession, name: str, column: str, value, schema: StructType | str) -> DataFrame:
        """Only the rows of one partition. Other partitions are not even listed, so they may be replaced meanwhile."""
        table = self.path(name)
        return read_or_empty(spark, f"{table}/{column}={value}", schema, table).where(F.col(column) == F.lit(value))

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Create or replace the whole table, schema included."""
        df.write.mode("overwrite").parquet(self.path(name))

    def append(self, df: DataFrame, name: str, single_file: bool = False) -> None:
        """Append rows; with ``single_file`` they land in one file, so they appear all or none."""
        out = df.coalesce(1) if single_file else df
        out.write.mode("append").parquet(self.path(name))

    def replace_partition(self, df: DataFrame, name: str, column: str, value, empty: bool | None = None) -> None:
        """Replace exactly the ``column = value`` part of the table.

        A missing table is created. One pass counts the rows and those with
        another value (or null); if there are any of the latter, nothing is
        written. A caller that has just counted its rows passes ``empty`` and
        saves this pass; a stray row then makes the write fail before commit.
        Empty input clears the partition.
        """
        spark = df.sparkSession
        if empty is None:
            rows, own = df.agg(F.count("*"), F.count_if(F.col(column) == F.lit(value))).first()
            if rows != own:
                raise PartitionMismatch(f"{name}: {rows - own} rows outside {column}={value}; nothing written")
            empty = rows == 0
        if empty:
            cleared = spark.createDataFrame([], df.drop(column).schema)
            cleared.write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value}")
            return
        marker = f"row outside {column}={value} offered to {name}"
        try:
            (
                in_partition(df, column, value, marker)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(column)
                .parquet(self.path(name))
            )
        except Exception as exc:
            if marker in str(exc):
                raise PartitionMismatch(f"{name}: rows outside {column}={value}; nothing written") from exc
            raise

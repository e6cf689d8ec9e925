"""A folder of Parquet tables written by the jobs (the curated store)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Marks the one row of a partition that a later write has emptied.
EMPTIED = "_emptied"
# How Spark reports a missing folder, and one without any data file.
NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
# Takes about a third less space than Spark's default for the exports' texts.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class TableStore:
    """Named Parquet tables under one root folder."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        df = spark.read.parquet(self.path(table))
        return df.filter(~F.col(EMPTIED)).drop(EMPTIED) if EMPTIED in df.columns else df

    def try_read(self, spark: SparkSession, table: str) -> DataFrame | None:
        """The table, or None when it has never been written. Any other failure is raised."""
        try:
            return self.read(spark, table)
        except AnalysisException as error:
            if error.getCondition() in NOT_WRITTEN:
                return None
            raise

    def overwrite(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(self.path(table))

    def replace_partitions(self, df: DataFrame, table: str, emptied: DataFrame, gather: bool = True) -> None:
        """Replace the partitions present in ``df``, and empty those that only ``emptied`` lists.

        The one column of ``emptied`` is the partition key. Spark replaces a partition
        only when it gets a row, so each listed one gets a marked row that ``read`` leaves out.
        The rows of a partition are brought together first. Otherwise every task would write a
        file of its own to each partition. Spark splits a very large one among several tasks.
        Rows that already lie together, partition by partition, need no ``gather``.
        """
        (key,) = emptied.columns
        marks = emptied.distinct().withColumn(EMPTIED, F.lit(True))
        rows = df.withColumn(EMPTIED, F.lit(False)).unionByName(marks, allowMissingColumns=True)
        (
            (rows.hint("rebalance", F.col(key)) if gather else rows)
            .write.mode("overwrite")
            .option("compression", COMPRESSION)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(key)
            .parquet(self.path(table))
        )

    def append(self, df: DataFrame, table: str, by: str | None = None) -> None:
        w = df.write.mode("append").option("compression", COMPRESSION)
        if by:
            w = w.partitionBy(by)
        w.parquet(self.path(table))

"""Tables written between the steps of a job, in the session's shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.operators.joins import bounded_broadcast
from docketry.sources.workspace import new_run_dir


class RunFolder:
    """A fresh shared folder for one run of one job.

    ``save`` writes a table there and reads it back, which cuts the lineage:
    when an executor is lost, later steps reread the table and recompute
    nothing before it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_run_dir(spark, label)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(df: DataFrame, key: str, label: str) -> DataFrame:
    """``df`` with a different number in ``key`` for each row, also where rows are equal.

    The number comes from the row's place in its file, so it is the same whenever the row
    is read again. A table that isn't read from files is written first.
    """
    file, row = free_name(df, "file"), free_name(df, "row")

    def places(table: DataFrame) -> DataFrame:
        return table.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))

    try:
        placed = places(df)
    except AnalysisException:
        placed = places(RunFolder(df.sparkSession, label).save(df, "rows"))
    number = free_name(placed, "number")
    files = placed.select(file).distinct().withColumn(number, F.row_number().over(Window.orderBy(file)).cast("long"))
    return placed.join(bounded_broadcast(files), file).withColumn(key, F.col(number) * 2**40 + F.col(row)).select(*df.columns, key)

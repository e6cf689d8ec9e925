import os
import time

from pyspark.sql import functions as F

from docketry.operators.quality import percent


def test_percentages_are_rounded_once(spark):
    rows = [(50, 1_000_003, 0.0), (50, 1_000_000, 0.01), (1, 3, 33.33), (2, 3, 66.67), (1, 800, 0.13), (5, 5, 100.0), (0, 0, None)]
    table = spark.createDataFrame(rows, "part long, whole long, want double")
    assert [r.got for r in table.select(percent(F.col("part"), F.col("whole")).alias("got")).collect()] == [want for *_, want in rows]

"""Ingest court export files from a landing folder as a stream.

The file source's checkpoint records which files were taken, so each arriving
file is read exactly once across restarts, and an ``availableNow`` trigger
processes whatever has arrived and stops. Output is appended to a Parquet folder
by the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketry.plans.court_rules import EXPORT_FILE_GLOB
from docketry.sources.court_csv import stream_court_csv
from docketry.sources.store import COMPRESSION


def ingest_arrived_files(spark: SparkSession, landing: str, output: str, checkpoint: str, glob: str = EXPORT_FILE_GLOB) -> DataFrame:
    """Append the records of newly arrived export files to ``output``; return the whole output."""
    records = stream_court_csv(spark, landing, glob)
    q = records.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("compression", COMPRESSION).outputMode("append").trigger(availableNow=True).start(output)
    q.awaitTermination()
    return spark.read.parquet(output)

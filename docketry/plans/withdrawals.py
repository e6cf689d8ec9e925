"""Withdrawing loads whose file is a copy of another loaded file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.plans.court_rules import STATUS_COMPLETED, STATUS_FAILED
from docketry.plans.loading import LEDGER_TABLE, SOURCE_TABLE
from docketry.sources.store import TableStore


def copied_loads(ledger: DataFrame, landed: DataFrame) -> DataFrame:
    """Completed loads (``load_id``, ``original``) with the content of another one, whose path, or else name, is smaller.

    Contents are compared by the hash in the ledger. Files without a hash are no copies.
    """
    loads = ledger.filter((F.col("load_status") == STATUS_COMPLETED) & F.col("file_hash").isNotNull()).select("load_id", "file_name", "file_hash")
    files = loads.join(landed.select("file_name", F.col("file_path").alias("path")), "file_name")
    first = files.groupBy("file_hash").agg(F.min(F.struct("path", "file_name"))["file_name"].alias("original"))
    return files.join(first, "file_hash").filter("file_name != original").select("load_id", "original")


def withdraw_copies(spark: SparkSession, store: TableStore, landed: DataFrame) -> DataFrame:
    """Remove the rows of copied loads from the stored source table, mark them in the ledger, and return them.

    The rows go first: a run that stops in between finds the same copies when it is run again.
    """
    ledger = store.read(spark, LEDGER_TABLE).checkpoint()
    copies = copied_loads(ledger, landed).checkpoint()
    nothing = spark.createDataFrame([], store.read(spark, SOURCE_TABLE).schema)
    store.replace_partitions(nothing, SOURCE_TABLE, copies.select("load_id"))
    withdrawn = F.col("original").isNotNull()
    marked = ledger.join(copies, "load_id", "left").withColumns({
        "rows_loaded": F.when(withdrawn, 0).otherwise(F.col("rows_loaded")),
        "load_status": F.when(withdrawn, STATUS_FAILED).otherwise(F.col("load_status")),
        "error_message": F.when(withdrawn, F.concat(F.lit("withdrawn: copy of "), "original")).otherwise(F.col("error_message")),
    })
    store.overwrite(marked.select(*ledger.columns), LEDGER_TABLE)
    return copies

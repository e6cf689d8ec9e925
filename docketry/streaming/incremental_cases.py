"""Maintain the keyed cases table from arriving export files.

Two streams, each with its own checkpoint, run one after the other:

1. *Candidates.* A micro-batch takes many arrived files, oldest first. Files with a
   malformed record are rejected whole; the others are reduced to one row per ``row_id``,
   that of the oldest file.
2. *Cases.* The first row of each ``row_id`` is kept in streaming state, so a batch looks
   up only the ids that it brings, however many cases are stored. An id is written in the
   batch that first brings it, and never again.

Each batch writes a folder of its own, which a repeated batch replaces, so restarts neither
lose nor repeat rows. For more ids than fit in memory, set the session's
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.dates import timestamp_ntz_lit
from docketry.functions.json import allow_duplicate_keys
from docketry.operators.joins import bounded_broadcast
from docketry.plans.court_rules import CASE_COLUMN_NAMES, CASE_COLUMNS, CSV_FIELDS, EXPORT_FILE_GLOB
from docketry.plans.incremental import BROAD, candidate_cases, one_per_row_id
from docketry.sources.court_csv import NEVER_TOO_OLD, stream_court_csv
from docketry.sources.store import TableStore

CANDIDATES = "arrived_cases"
CASES = "cases"
BATCH = "batch"
# A row's number has its batch above these bits and its task above the lowest 33. A file is
# read by one task, so there are no more tasks in a batch than files.
BATCH_BITS = 43
MAX_FILES_PER_TRIGGER = 2 ** (BATCH_BITS - 33)
CASE_TYPES = {"row_id": "long", "file_date": "date", "source_id": "long"}
# Fields of a record that no case is made from, the long texts of the parties among them.
NOT_READ = sorted(set(CSV_FIELDS) - {source for _, source in CASE_COLUMNS} - {"cjis"})
CANDIDATE_COLUMNS = (*CASE_COLUMN_NAMES, "source_id")
CANDIDATE_SCHEMA = ", ".join(f"{c} {CASE_TYPES.get(c, 'string')}" for c in CANDIDATE_COLUMNS)


def _batch_folder(store: TableStore, table: str, batch_id: int) -> str:
    return f"{store.path(table)}/{BATCH}={batch_id}"


def _write_candidates(store: TableStore, lookup: DataFrame, mode: str, files: DataFrame, batch_id: int) -> None:
    needed = files.withColumns({c: F.lit(None).cast("string") for c in NOT_READ})
    numbered = needed.withColumn("source_id", F.lit(batch_id * 2**BATCH_BITS) + F.monotonically_increasing_id()).persist()
    malformed = numbered.filter("is_malformed").select("file_name").distinct()
    accepted = numbered.join(bounded_broadcast(malformed), "file_name", "left_anti")
    best = one_per_row_id(candidate_cases(accepted, lookup, mode))
    best.select(*CANDIDATE_COLUMNS).write.mode("overwrite").parquet(_batch_folder(store, CANDIDATES, batch_id))
    numbered.unpersist()


def _write_new_cases(store: TableStore, as_of, seen: DataFrame, batch_id: int) -> None:
    new = seen.filter("first_seen = last_seen").select("first.*", timestamp_ntz_lit(as_of).alias("processed_at"))
    new.write.mode("overwrite").parquet(_batch_folder(store, CASES, batch_id))


def _run(rows: DataFrame, write, checkpoint: str, output_mode: str = "append") -> None:
    stream = rows.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    stream.trigger(availableNow=True).start().awaitTermination()


def stream_cases(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    lookup: DataFrame,
    checkpoint: str,
    as_of,
    mode: str = BROAD,
    glob: str = EXPORT_FILE_GLOB,
    files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Process every arrived file once and return the cases table.

    A ``row_id`` keeps the row of the oldest file that had arrived when it was first
    seen. A file that arrives later never changes it, even if it is older.
    """
    if not 0 < files_per_trigger <= MAX_FILES_PER_TRIGGER:
        raise ValueError(f"files_per_trigger must be between 1 and {MAX_FILES_PER_TRIGGER}, not {files_per_trigger}")
    allow_duplicate_keys(spark)
    files = stream_court_csv(spark, landing, glob, files_per_trigger)
    # Of one id's rows in a batch, that of the lowest load wins: here the oldest file.
    files = files.select("*", F.unix_micros("_metadata.file_modification_time").alias("load_id"))
    _run(files, lambda df, batch_id: _write_candidates(store, lookup, mode, df, batch_id), f"{checkpoint}/candidates")

    arrived = spark.readStream.schema(CANDIDATE_SCHEMA).option("maxFileAge", NEVER_TOO_OLD).parquet(f"{store.path(CANDIDATES)}/*")
    # The current time is the same for all rows of a batch, also when the batch is repeated.
    # So the two times differ for every id that an earlier batch has brought.
    seen = arrived.withColumn("now", F.current_timestamp()).groupBy("row_id").agg(
        F.min_by(F.struct(*CANDIDATE_COLUMNS), "source_id").alias("first"), F.min("now").alias("first_seen"), F.max("now").alias("last_seen")
    )
    _run(seen, lambda df, batch_id: _write_new_cases(store, as_of, df, batch_id), f"{checkpoint}/cases", "update")
    return store.read(spark, CASES).drop(BATCH)

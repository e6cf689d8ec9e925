"""Lineage edges and table usage maintained from the query log read as a stream.

Entries are de-duplicated on ``query_id`` in the state store with no watermark,
so an entry logged again, however late, changes nothing. Aggregates are kept in
streaming state and each trigger replaces the output table with the complete
result, so a restart from the checkpoint converges to the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUERY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("statement_type", T.StringType()),
        T.StructField("reads", T.ArrayType(T.StringType())),
        T.StructField("writes", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)


def _run_complete(agg: DataFrame, finish, checkpoint: str) -> None:
    q = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(finish).trigger(availableNow=True).start()
    q.awaitTermination()

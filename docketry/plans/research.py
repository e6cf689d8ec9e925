"""Cases for researchers, with tokens in place of case ids and names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.operators.joins import one_row
from docketry.plans.case_reports import party_key

BLOCK_BYTES = 64  # of SHA-256, as HMAC uses it


def secret_keys(spark: SparkSession, secret: bytes) -> DataFrame:
    """The two keys that HMAC-SHA-256 derives from a secret of up to 64 bytes, as one row.

    As data of a table they don't show in plans or logs, where literals would.
    """
    if not 16 <= len(secret) <= BLOCK_BYTES:
        raise ValueError(f"the secret must have 16 to {BLOCK_BYTES} bytes")
    padded = secret.ljust(BLOCK_BYTES, b"\0")
    keys = [bytearray(b ^ pad for b in padded) for pad in (0x36, 0x5C)]
    return one_row(spark.createDataFrame([keys], "inner_key binary, outer_key binary"))


def token(kind: str, value: Column) -> Column:
    """HMAC-SHA-256 of ``kind:value`` under the keys of ``secret_keys``; NULL for NULL."""
    message = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
    inner = F.unhex(F.sha2(F.concat("inner_key", message), 256))
    return F.sha2(F.concat("outer_key", inner), 256)


def research_extract(cases: DataFrame, defendants: DataFrame, secret: bytes) -> DataFrame:
    """Each case with each of its defendants; people stay traceable across cases by their token.

    Equal ids or names have equal tokens, and only who knows the secret can tell whose they
    are. Letter case and outer blanks of names don't count. Filing dates are cut to their
    month. Rows are ordered by token, since their old order would give the ids' order away.
    """
    people = defendants.select("row_id", "name", F.col("city").alias("defendant_city"), F.col("state").alias("defendant_state"))
    both = cases.select("row_id", "court", "category", "file_date").join(people, "row_id", "left").crossJoin(secret_keys(cases.sparkSession, secret))
    return both.select(
        token("case", F.col("row_id")).alias("case_token"), "court", "category", F.trunc("file_date", "month").alias("file_month"),
        token("person", party_key(F.col("name"))).alias("person_token"), "defendant_city", "defendant_state",
    ).sortWithinPartitions("case_token", "person_token")

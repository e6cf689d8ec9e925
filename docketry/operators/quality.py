"""Data-quality checks that return report tables marked pass, warn or fail."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PASS, WARN, FAIL = "pass", "warn", "fail"


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_status(n: Column, threshold: int) -> Column:
    """pass above the threshold, warn when not empty, fail when empty or missing."""
    return F.when(n > threshold, PASS).when(n > 0, WARN).otherwise(FAIL)


def check_row_counts(
    spark: SparkSession, tables: Mapping[str, DataFrame | None], thresholds: Mapping[str, int]
) -> DataFrame:
    """One row per required table: table_name, row_count (NULL when missing), status."""
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("row_count"), F.lit(FAIL).alias("status")
                )
            )
            continue
        counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"), "row_count", count_status(F.col("row_count"), thresholds.get(name, 0)).alias("status")
            )
        )
    return union_all(parts)


def null_count(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("null_count"), F.count(F.lit(1)).alias("total_rows"))


def check_no_nulls(df: DataFrame, col: str, check_name: str) -> DataFrame:
    """pass when ``col`` is never NULL, else fail."""
    return null_count(df, col).select(
        F.lit(check_name).alias("check_name"),
        "null_count",
        F.when(F.col("null_count") == 0, PASS).otherwise(FAIL).alias("status"),
    )


def check_null_share(df: DataFrame, col: str, check_name: str, max_share: float = 0.5) -> DataFrame:
    """pass when NULLs are strictly fewer than ``max_share`` of the rows, else warn (an empty table warns)."""
    return null_count(df, col).select(
        F.lit(check_name).alias("check_name"),
        "null_count",
        F.when(F.col("null_count") < F.col("total_rows") * F.lit(max_share), PASS).otherwise(WARN).alias("status"),
    )


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole in whole numbers, rounded half up to two places; NULL when whole is 0."""
    part, whole = part.cast("bigint"), whole.cast("bigint")
    return F.call_function("div", part * 20000 + whole, F.nullif(whole * 2, F.lit(0).cast("bigint"))) / F.lit(100.0)


def check_linkage(cases: DataFrame, defendants: DataFrame, plaintiffs: DataFrame, key: str = "row_id") -> DataFrame:
    """Distinct case keys with defendants, plaintiffs and both, as a share of case rows.

    Party keys are reduced to distinct values before joining, so the join never
    multiplies case rows by party counts.
    """
    d = defendants.filter(F.col(key).isNotNull()).select(key).distinct().withColumn("has_d", F.lit(True))
    p = plaintiffs.filter(F.col(key).isNotNull()).select(key).distinct().withColumn("has_p", F.lit(True))
    keys = cases.filter(F.col(key).isNotNull()).select(key).distinct()
    linked = keys.join(d, key, "left").join(p, key, "left").agg(
        F.count_if(F.col("has_d")).alias("d"),
        F.count_if(F.col("has_p")).alias("p"),
        F.count_if(F.col("has_d") & F.col("has_p")).alias("b"),
    )
    total = cases.agg(F.count(F.lit(1)).alias("n"))
    both = linked.crossJoin(F.broadcast(total))
    return both.select(
        F.explode(
            F.array(
                F.struct(F.lit("cases_with_defendants").alias("metric"), F.col("d").alias("case_ids")),
                F.struct(F.lit("cases_with_plaintiffs").alias("metric"), F.col("p").alias("case_ids")),
                F.struct(F.lit("cases_with_both").alias("metric"), F.col("b").alias("case_ids")),
            )
        ).alias("m"),
        "n",
    ).select("m.metric", F.col("m.case_ids").cast("bigint").alias("case_ids"), percent(F.col("m.case_ids"), F.col("n")).alias("percentage"))


def check_duplicates(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Rows minus distinct non-NULL keys; pass at zero, else warn."""
    counted = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(F.col(key)).alias("distinct_row_ids"))
    dup = F.col("total_rows") - F.col("distinct_row_ids")
    return counted.select(
        "total_rows",
        "distinct_row_ids",
        dup.alias("duplicate_count"),
        F.when(dup == 0, PASS).otherwise(WARN).alias("status"),
    )


def unique_key_violations(df: DataFrame, table_name: str, key_name: str, key_exprs: Iterable[Column], where: Column | None = None) -> DataFrame:
    """Values of a (possibly composite, case-folded or partial) unique key held by two or more rows.

    Rows with a NULL key part are ignored; composite values are joined with '|'.
    """
    exprs = list(key_exprs)
    src = df if where is None else df.filter(where)
    not_null = None
    for e in exprs:
        cond = e.isNotNull()
        not_null = cond if not_null is None else (not_null & cond)
    keyed = src.filter(not_null).select(F.concat_ws("|", *[e.cast("string") for e in exprs]).alias("key_value"))
    return (
        keyed.groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), F.lit(key_name).alias("key_name"), "key_value", "row_count")
    )


def orphan_count(child: DataFrame, child_col: Column, parent_keys: DataFrame, name: str) -> DataFrame:
    """Non-NULL references in ``child`` with no equal value in ``parent_keys`` (one column), repeats counted."""
    refs = child.select(child_col.alias("ref")).filter(F.col("ref").isNotNull())
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("ref")).distinct()
    missing = refs.join(parents, "ref", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(name).alias("reference_name"), "orphans")


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One pass over ``df`` counting rows that break each rule (a rule is True when broken)."""
    counted = df.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(f"r{i}") for i, v in enumerate(rules.values())])
    pairs = [F.struct(F.lit(name).alias("rule_name"), F.col(f"r{i}").cast("bigint").alias("violations")) for i, name in enumerate(rules)]
    return counted.select(F.explode(F.array(*pairs)).alias("r")).select("r.rule_name", "r.violations")


def not_null_rule(c: Column) -> Column:
    return c.isNull()


def allowed_values_rule(c: Column, allowed: Iterable[str]) -> Column:
    """Broken when the value is set and not one of the allowed values (NULL passes)."""
    return c.isNotNull() & ~c.isin(list(allowed))

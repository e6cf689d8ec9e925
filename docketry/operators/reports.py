"""Summary reports: group counts, shares, top-k, ranges and stage funnels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.quality import percent


def category_counts(df: DataFrame, col: str, keep_null: bool = True, count_col: str = "case_count") -> DataFrame:
    """Rows per exact value of ``col``; NULL forms its own group unless dropped."""
    src = df if keep_null else df.filter(F.col(col).isNotNull())
    return src.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def category_share(df: DataFrame, col: str, count_col: str = "case_count") -> DataFrame:
    """Count and percentage of the total per non-NULL value, to two decimals.

    The total is taken over the small grouped result only.
    """
    counts = category_counts(df, col, keep_null=False, count_col=count_col)
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.select(col, count_col, percent(F.col(count_col), total).alias("percentage"))


def top_values(df: DataFrame, col: str, k: int, keep_null: bool, count_col: str = "case_count") -> DataFrame:
    """The ``k`` most frequent values; ties ordered by value, NULL first."""
    counts = category_counts(df, col, keep_null=keep_null, count_col=count_col)
    return counts.orderBy(F.col(count_col).desc(), F.col(col).asc_nulls_first()).limit(k)


def date_range(df: DataFrame, col: str, names=("earliest", "latest", "total")) -> DataFrame:
    """Earliest and latest non-NULL date and the number of all rows."""
    lo, hi, n = names
    return df.agg(F.min(col).alias(lo), F.max(col).alias(hi), F.count(F.lit(1)).alias(n))


def stage_funnel(stages: Mapping[str, DataFrame], step_col: str = "step", count_col: str = "row_count") -> DataFrame:
    """Row count after each named stage, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(step_col), F.col(count_col))
        for name, df in stages.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metrics_as_text(metrics: Mapping[str, DataFrame], metric_col: str = "metric", value_col: str = "value") -> DataFrame:
    """(metric, value) rows from one-row, one-column frames, the value as decimal text."""
    parts = [df.select(F.lit(name).alias(metric_col), F.col(df.columns[0]).cast("string").alias(value_col)) for name, df in metrics.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

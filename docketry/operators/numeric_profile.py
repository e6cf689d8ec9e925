"""Exact profiles of integer columns, medians included, without sorting a column in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranges that a column is cut into at a time while its middle is looked for.
RANGES = 1024
DECIMAL = "decimal(38,0)"


def values_at_ranks(counted: DataFrame, wanted: dict[str, list[int]], bounds: dict[str, tuple[int, int]]) -> dict[tuple[str, int], int]:
    """The values that have the given ranks, from 1, in each column.

    ``counted`` has ``column``, ``value`` and how often it occurs, ``n``. Values are counted by
    range, then the range that holds a rank is cut further, until it is a single value. A pass
    brings at most RANGES small rows for each rank to the driver.
    """
    spark = counted.sparkSession
    # For each rank: its column, the least value of its range, the range's width, and how many values lie before it.
    open_ranks = {(column, rank): (low, high - low + 1, 0) for column, ranks in wanted.items() for rank in ranks for low, high in (bounds[column],)}
    while any(width > 1 for _, width, _ in open_ranks.values()):
        rows = [(column, rank, str(low), str(low + width), str(-(-width // RANGES))) for (column, rank), (low, width, _) in open_ranks.items()]
        ranges = spark.createDataFrame(rows, "column string, rank long, low string, end string, step string").select("column", "rank", *[F.col(c).cast(DECIMAL).alias(c) for c in ("low", "end", "step")])
        inside = counted.join(F.broadcast(ranges), "column").filter((F.col("value") >= F.col("low")) & (F.col("value") < F.col("end")))
        place = F.expr(f"CAST((CAST(value AS {DECIMAL}) - low) DIV step AS INT)")  # division with a fraction would round
        found: dict[tuple[str, int], list[tuple[int, int]]] = {}
        for row in inside.groupBy("column", "rank", place.alias("place")).agg(F.sum("n").alias("n")).collect():
            found.setdefault((row.column, row.rank), []).append((row.place, row.n))
        for key, (low, width, before) in open_ranks.items():
            step = -(-width // RANGES)
            for at, n in sorted(found[key]):
                if before + n >= key[1]:
                    open_ranks[key] = (low + at * step, min(step, width - at * step), before)
                    break
                before += n
    return {key: low for key, (low, _, _) in open_ranks.items()}


def profile_integers(values: DataFrame, keys: tuple[str, ...] = ("table_name", "column_name")) -> DataFrame:
    """One row per column with counts, extremes, mean, population deviation and median of its values.

    ``values`` has one row for each value: ``keys``, which name its column, and ``value``. NULLs
    are counted, and statistics cover all others; without any they are NULL. Equal values are
    counted first, so later steps see each value of a column once.
    """
    name = F.to_json(F.struct(*keys))
    counted = values.groupBy(*keys, F.col("value").cast("long").alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn("column", name).checkpoint()
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    total = F.sum(F.col("value").cast(DECIMAL) * known)
    stats = counted.groupBy("column", *keys).agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), (total.cast("double") / F.sum(known)).alias("mean_value"),
    ).checkpoint()
    filled = {row.column: row for row in stats.filter("distinct_count > 0").collect()}  # one row for each profiled column
    sizes = {column: row.row_count - row.null_count for column, row in filled.items()}
    middle = {column: sorted({(n + 1) // 2, n // 2 + 1}) for column, n in sizes.items()}
    at = values_at_ranks(counted.filter("value IS NOT NULL"), middle, {column: (row.min_value, row.max_value) for column, row in filled.items()})
    medians = [(column, sum(at[column, rank] for rank in ranks) / len(ranks)) for column, ranks in middle.items()]
    spread = F.sum(known * F.pow(F.col("value") - F.col("mean_value"), 2)) / F.sum(known)
    deviations = counted.join(F.broadcast(stats.select("column", "mean_value")), "column").groupBy("column").agg(F.sqrt(spread).alias("std_dev"))
    result = stats.join(deviations, "column").join(counted.sparkSession.createDataFrame(medians, "column string, median_value double"), "column", "left")
    return result.select(*keys, "row_count", "null_count", "distinct_count", "min_value", "max_value", "mean_value", "std_dev", "median_value")

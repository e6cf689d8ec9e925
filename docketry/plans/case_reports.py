"""Reports over the court cases: what each export changed, status histories, monthly filings, and who files them against whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.ids import strict_bigint
from docketry.operators.joins import bounded_broadcast
from docketry.plans.court_rules import CSV_FIELDS

WRITTEN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def status_history(source: DataFrame) -> DataFrame:
    """Periods in which the status of a case stayed the same, from the update times of its exported records.

    Records without a valid update time say nothing. Several statuses at one time
    count as the byte-largest. The last period of a case is open.
    """
    at = F.when(F.col("updated_at").rlike(WRITTEN_TIME), F.col("updated_at").try_cast("timestamp_ntz"))
    seen = source.select(strict_bigint(F.col("id"), "id").alias("row_id"), at.alias("valid_from"), "status").filter("valid_from IS NOT NULL AND row_id IS NOT NULL")
    states = seen.groupBy("row_id", "valid_from").agg(F.max("status").alias("status"))
    in_time = Window.partitionBy("row_id").orderBy("valid_from")
    begins = F.row_number().over(in_time).eqNullSafe(1) | ~F.col("status").eqNullSafe(F.lag("status").over(in_time))
    starts = states.withColumn("begins", begins).filter("begins")
    return starts.select("row_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "status")


def monthly_filings(cases: DataFrame) -> DataFrame:
    """Cases filed per court, category and month, without gaps, beside the same month of the year before.

    The months of a series are few, so they are gathered into one map, and each month is looked up there.
    """
    month = F.trunc("file_date", "month").alias("month")
    filed = cases.filter("row_id IS NOT NULL AND file_date IS NOT NULL").select("court", "category", month, "row_id").distinct()
    counts = filed.groupBy("court", "category", "month").agg(F.count(F.lit(1)).alias("n"))
    series = counts.groupBy("court", "category").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"), F.min("month").alias("first"), F.max("month").alias("last"))
    dense = series.select("court", "category", "by_month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))

    def in_month(when: Column) -> Column:
        return F.coalesce(F.try_element_at("by_month", when), F.lit(0))

    return dense.select("court", "category", "month", in_month(F.col("month")).alias("case_count"), in_month(F.add_months("month", -12)).alias("year_before"))


def party_key(name: Column) -> Column:
    """A party's name for comparison: without letter case and outer blanks; NULL where it says nothing."""
    key = F.lower(F.btrim(name, F.lit(" \t\r\n")))
    return F.when(~key.isin("", "na"), key)


def plaintiff_filings(cases: DataFrame, plaintiffs: DataFrame) -> DataFrame:
    """Cases, courts and dates per plaintiff and category. Repeated rows are dropped before the join, so they multiply nothing."""
    named = plaintiffs.select("row_id", party_key(F.col("name")).alias("plaintiff_key")).filter("plaintiff_key IS NOT NULL AND row_id IS NOT NULL").distinct()
    filed = cases.select("row_id", "category", "court", "file_date").distinct()
    return named.join(filed, "row_id").groupBy("plaintiff_key", "category").agg(
        F.count_distinct("row_id").alias("case_count"), F.count_distinct("court").alias("court_count"), F.min("file_date").alias("first_file_date"), F.max("file_date").alias("last_file_date"),
    )


# Fields of a record that say nothing about its case.
NOT_COMPARED = ("row_num", "id", "last_scrape")


def change_feed(source: DataFrame, files: DataFrame) -> DataFrame:
    """The cases that each exported file brought anew or changed, with the names of the changed fields.

    A field of a case has changed when its set of distinct values differs from that in the last
    file before which holds the case. ``files`` gives ``modified_at`` for each ``file_name``. Each
    set is kept as the exclusive or of its values' hashes, which stays small however often a
    case repeats in a file. Records without an id belong to no case.

    Mostly all records of a case in one file are alike, and each set is the one value's hash.
    Only the records of the other cases are taken apart into single values.
    """
    fields = sorted(set(CSV_FIELDS) - set(NOT_COMPARED))
    # Files are few, so numbering them in one ordered task is cheap.
    numbered = bounded_broadcast(files.select("file_name", F.row_number().over(Window.orderBy("modified_at", "file_name")).alias("at")))
    case = ["at", "row_id"]
    records = source.join(numbered, "file_name").select(
        "at", strict_bigint(F.col("id"), "id").alias("row_id"), *[F.xxhash64(F.col(f).isNull(), F.col(f)).alias(f) for f in fields]
    ).filter("row_id IS NOT NULL")
    whole = F.xxhash64(*fields)
    cases = records.groupBy(*case).agg((F.min(whole) == F.max(whole)).alias("alike"), *[F.min(f).alias(f) for f in fields])
    alike = cases.filter("alike").select(*case, F.array(*fields).alias("sets"))
    mixed = records.join(cases.filter("NOT alike").select(*case), case, "left_semi")
    values = mixed.select(*case, F.posexplode(F.array(*fields)).alias("field", "value")).distinct()
    sets = values.groupBy(*case).agg(F.array(*[F.bit_xor(F.when(F.col("field") == i, F.col("value"))) for i in range(len(fields))]).alias("sets"))
    compared = alike.unionByName(sets).withColumn("before", F.lag("sets").over(Window.partitionBy("row_id").orderBy("at")))
    changed = F.array_compact(F.array(*[F.when(F.col("sets")[i] != F.col("before")[i], F.lit(f)) for i, f in enumerate(fields)]))
    is_new = F.col("before").isNull()
    feed = compared.join(numbered, "at").select("file_name", "row_id", F.when(is_new, "new").otherwise("changed").alias("change"), F.when(~is_new, changed).alias("changed_fields"))
    return feed.filter("changed_fields IS NULL OR size(changed_fields) > 0")


EVICTIONS = ("EVICTION", "POSSIBLE EVICTION")


def _in_several_cases(parties: DataFrame, cases: DataFrame, key: str) -> DataFrame:
    """Each party of the cases once per case, without those who have a single case."""
    named = parties.select("row_id", party_key(F.col("name")).alias(key)).filter(F.col(key).isNotNull()).distinct().join(cases, "row_id", "left_semi")
    several = named.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return named.join(several, key, "left_semi")


def serial_filings(cases: DataFrame, plaintiffs: DataFrame, defendants: DataFrame) -> DataFrame:
    """Landlords and tenants who meet in two or more eviction cases, with the fewest days between two of them.

    Most tenants have one case and are left out before landlords and tenants are joined.
    Cases are counted by day first, so a pair's days are few even when its cases are many.
    """
    evictions = cases.filter(F.col("category").isin(*EVICTIONS) & F.col("row_id").isNotNull()).groupBy("row_id").agg(F.min("file_date").alias("day"))
    landlords = _in_several_cases(plaintiffs, evictions, "plaintiff_key")
    tenants = _in_several_cases(defendants, evictions, "defendant_key")
    pair = ["plaintiff_key", "defendant_key"]
    days = landlords.join(tenants, "row_id").join(evictions, "row_id").groupBy(*pair, "day").agg(F.count(F.lit(1)).alias("n"))
    since_last = F.date_diff("day", F.lag("day").over(Window.partitionBy(*pair).orderBy("day")))
    gaps = days.withColumn("gap", F.when(F.col("day").isNotNull() & (F.col("n") > 1), 0).otherwise(since_last))
    met = gaps.groupBy(*pair).agg(
        F.sum("n").alias("case_count"), F.min("day").alias("first_file_date"), F.max("day").alias("last_file_date"), F.min("gap").alias("shortest_gap_days"),
    )
    return met.filter("case_count > 1")

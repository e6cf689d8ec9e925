"""Incremental processing of completed loads into keyed ``cases``, ``defendants``
and ``plaintiffs`` tables.

Candidate case rows are labelled source rows cleaned as the procedures clean
them (``NA`` and ``''`` become NULL except in ``id``, ``created_at``,
``updated_at`` and ``error``) and passing the court-system and CJIS exclusions.
``strict`` mode keeps the known subtypes; ``broad`` mode keeps every subtype.
One row per ``row_id`` is appended and an existing ``row_id`` always wins.

Parties of every row of a processed load whose ``row_id`` is a known case are
written into that load's partition, replacing it, so a rerun never doubles
them. A load is marked done only after its parties are written, so a stopped
run picks the load up again and the final tables equal one uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.dates import timestamp_ntz_lit
from docketry.functions.json import allow_duplicate_keys
from docketry.operators.joins import bounded_broadcast
from docketry.operators.routing import normalize_nulls
from docketry.plans.court_rules import (
    CASE_COLUMN_NAMES,
    CSV_FIELDS,
    PROCEDURE_NULL_EXEMPT,
    PROCEDURE_SENTINELS,
    STATUS_COMPLETED,
    VIEW_SENTINELS,
)
from docketry.plans.curation import (
    case_projection,
    category_broad,
    category_strict,
    is_known,
    label_cases,
    party_rows,
    passes_branch_a,
)
from docketry.sources.store import TableStore
from docketry.sources.workspace import new_run_dir

STRICT = "strict"
BROAD = "broad"
CASES = "cases"
DEFENDANTS = "defendants"
PLAINTIFFS = "plaintiffs"
DONE_LOADS = "processed_loads"
INCREMENTAL_CASE_COLUMNS = CASE_COLUMN_NAMES + ("source_id", "processed_at")


def clean_for_procedure(source: DataFrame) -> DataFrame:
    """Source rows with ``NA`` and ``''`` as NULL, except the exempt columns."""
    return normalize_nulls(source, CSV_FIELDS, PROCEDURE_SENTINELS, PROCEDURE_NULL_EXEMPT)


def candidate_cases(source: DataFrame, lookup: DataFrame, mode: str) -> DataFrame:
    """Labelled, cleaned and filtered rows projected to case columns plus ``source_id``."""
    labelled = label_cases(source, lookup)
    cleaned = normalize_nulls(labelled, CSV_FIELDS, PROCEDURE_SENTINELS, PROCEDURE_NULL_EXEMPT)
    kept = cleaned.filter(passes_branch_a(F.col("court_system"), F.col("cjis")))
    if mode == STRICT:
        kept = kept.filter(is_known(F.col("subtype")))
        category = category_strict(F.col("subtype"))
    elif mode == BROAD:
        category = category_broad(F.col("subtype"))
    else:
        raise ValueError(f"mode must be {STRICT!r} or {BROAD!r}, not {mode!r}")
    return kept.select(*case_projection(category), "source_id", "load_id")


def one_per_row_id(candidates: DataFrame) -> DataFrame:
    """One candidate per ``row_id``: that of the lowest load, then of the lowest ``(source_id, category)``.

    A min over a struct aggregates map-side, so a row_id repeated in a third of
    all rows still reduces to one row per task before the shuffle.
    """
    order = ("load_id", "source_id", "category")
    others = [c for c in candidates.columns if c not in ("row_id", *order)]
    best = candidates.filter(F.col("row_id").isNotNull()).groupBy("row_id").agg(
        F.min(F.struct(*order, *others)).alias("b")
    )
    return best.select("row_id", "b.*")


def completed_loads(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("load_status") == STATUS_COMPLETED).select("load_id", "file_name")


def loads_with_cases(source: DataFrame, cases: DataFrame) -> DataFrame:
    """Load ids having at least one source row whose ``source_id`` is in ``cases``."""
    return source.join(cases.select("source_id").distinct(), "source_id", "left_semi").select("load_id").distinct()


def pending_loads(ledger: DataFrame, source: DataFrame, cases: DataFrame | None, load_id: int | None = None) -> DataFrame:
    """Completed loads none of whose rows is in ``cases``; an explicit load id bypasses the test."""
    done = completed_loads(ledger)
    if load_id is not None:
        return done.filter(F.col("load_id") == F.lit(load_id))
    if cases is None:
        return done
    return done.join(loads_with_cases(source, cases), "load_id", "left_anti")


def rows_of_known_cases(source: DataFrame, loads: DataFrame, cases: DataFrame) -> DataFrame:
    """Source rows of ``loads`` whose ``row_id`` equals a ``row_id`` in ``cases``."""
    in_loads = source.join(bounded_broadcast(loads.select("load_id")), "load_id", "left_semi")
    with_id = in_loads.withColumn("row_id", F.col("id").cast("bigint"))
    return with_id.join(cases.select("row_id").distinct(), "row_id", "left_semi")


def incremental_parties(rows: DataFrame, text_col: str) -> DataFrame:
    """Party rows of the given source rows tagged with their ``load_id``; NULL and ``NA`` text give none."""
    usable = rows.filter(F.col(text_col).isNotNull() & ~F.col(text_col).isin(list(VIEW_SENTINELS)))
    return party_rows(usable, text_col, keep=("row_id", "load_id"))


@dataclass
class ProcessingReport:
    report: DataFrame
    cases: DataFrame
    defendants: DataFrame
    plaintiffs: DataFrame


def new_cases(source: DataFrame, lookup: DataFrame, loads: DataFrame, existing: DataFrame | None, mode: str, as_of) -> DataFrame:
    """Cases of ``loads`` whose ``row_id`` is not yet in ``existing``."""
    rows = source.join(bounded_broadcast(loads.select("load_id")), "load_id", "left_semi")
    best = one_per_row_id(candidate_cases(rows, lookup, mode))
    if existing is not None:
        best = best.join(existing.select("row_id"), "row_id", "left_anti")
    return best.select(*CASE_COLUMN_NAMES, "source_id", timestamp_ntz_lit(as_of).alias("processed_at"))


def _count_rows(store: TableStore, spark: SparkSession, table: str, loads: DataFrame) -> int:
    current = store.try_read(spark, table)
    if current is None:
        return 0
    return current.join(loads.select("load_id"), "load_id", "left_semi").count()


def process_pending(
    spark: SparkSession,
    store: TableStore,
    source: DataFrame,
    lookup: DataFrame,
    ledger: DataFrame,
    mode: str = BROAD,
    as_of=None,
    load_id: int | None = None,
) -> ProcessingReport:
    """Process pending loads into the keyed tables of ``store`` and report rows added.

    Pending loads are chosen and materialised before anything is written; loads
    whose parties were not finished by an earlier run are taken again.
    """
    allow_duplicate_keys(spark)
    cases = store.try_read(spark, CASES)
    done = store.try_read(spark, DONE_LOADS)
    pending = pending_loads(ledger, source, cases, load_id)
    if load_id is None:
        unfinished = completed_loads(ledger)
        if done is not None:
            unfinished = unfinished.join(done, "load_id", "left_anti")
        pending = pending.unionByName(unfinished).distinct()
    pending = pending.checkpoint()

    added = new_cases(source, lookup, pending, cases, mode, as_of).checkpoint()
    n_cases = added.count()
    store.append(added, CASES)
    cases = store.read(spark, CASES)

    # Both kinds of parties are read from these rows, and each reads its own text only.
    known = TableStore(new_run_dir(spark, "known-cases"))
    known.overwrite(rows_of_known_cases(source, pending, cases).select("row_id", "load_id", "defendant", "plaintiff"), "rows")
    rows = known.read(spark, "rows")
    counts = {CASES: n_cases}
    for table, col in ((DEFENDANTS, "defendant"), (PLAINTIFFS, "plaintiff")):
        before = _count_rows(store, spark, table, pending)
        parties = incremental_parties(rows, col).withColumn("processed_at", timestamp_ntz_lit(as_of))
        store.replace_partitions(parties, table, pending.select("load_id"))
        counts[table] = _count_rows(store, spark, table, pending) - before
    store.append(pending.select("load_id"), DONE_LOADS)

    report = spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "target string, rows_added bigint")
    return ProcessingReport(
        report=report,
        cases=store.read(spark, CASES),
        defendants=store.try_read(spark, DEFENDANTS),
        plaintiffs=store.try_read(spark, PLAINTIFFS),
    )

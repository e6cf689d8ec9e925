"""Court curation jobs over a folder of raw tables.

Each job takes ``(spark, data_dir)``: it reads the raw court tables
(``court_records``, ``landed_files``, ``load_ledger``, ``case_type_lookup``) from
``data_dir``, runs the load batch into a fresh store under the shared
checkpoint folder and returns its result as a DataFrame. ``as_of`` is the batch
clock, passed in so that reruns agree.
"""

from __future__ import annotations

import os
import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.json import allow_duplicate_keys
from docketry.functions.text import court_from_file_name
from docketry.operators import quality, reports
from docketry.operators.nested import explode_json, json_kinds, unpack_fields
from docketry.operators.routing import normalize_nulls
from docketry.plans import case_reports, curation, incremental, loading, research, withdrawals
from docketry.plans.court_rules import (
    CASE_COLUMN_NAMES,
    CSV_FIELDS,
    PARTY_DATE_KEYS,
    PARTY_TEXT_KEYS,
    PROCEDURE_NULL_EXEMPT,
    PROCEDURE_SENTINELS,
    STATUS_COMPLETED,
    STATUS_FAILED,
)
from docketry.sources.store import TableStore
from docketry.sources.tables import read_table
from docketry.sources.workspace import new_run_dir

BATCH_AS_OF = "2025-01-01 00:00:00"

# Row-count thresholds of the verification report: above them a table passes.
ROW_COUNT_THRESHOLDS = {
    "source_data": 25_000,
    "case_types": 300,
    "final_cases": 0,
    "final_defendants": 0,
    "final_plaintiffs": 0,
}


@dataclass
class CourtBatch:
    store: TableStore
    load: loading.CourtLoad
    lookup: DataFrame


def run_batch(spark: SparkSession, data_dir: str, as_of=BATCH_AS_OF, with_lookup: bool = True, store_source: bool = True) -> CourtBatch:
    """Load the lookup and the landed files of ``data_dir`` into a new store.

    Reports pass ``store_source=False``: they read the batch's source rows straight
    from the landed records, and no copy of them is written.
    """
    store = TableStore(new_run_dir(spark, "court"))
    lookup = None
    if with_lookup:
        lookup = curation.load_case_types(spark, read_table(spark, data_dir, "case_type_lookup"), store, as_of)
    tables = [read_table(spark, data_dir, name) for name in ("court_records", "landed_files", "load_ledger")]
    load = loading.load_court_files(spark, *tables, store, as_of) if store_source else loading.stage_court_files(*tables, as_of)
    return CourtBatch(store, load, lookup)


def _labelled(spark: SparkSession, data_dir: str) -> tuple[CourtBatch, DataFrame]:
    b = run_batch(spark, data_dir, store_source=False)
    return b, curation.label_cases(b.load.source, b.lookup)


def _final(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    allow_duplicate_keys(spark)
    _, labelled = _labelled(spark, data_dir)
    if which == curation.FINAL_CASES:
        return curation.final_cases(labelled)
    return curation.final_parties(labelled, "defendant" if which == curation.FINAL_DEFENDANTS else "plaintiff")


def _rebuilt(spark: SparkSession, data_dir: str, store_source: bool = False) -> tuple[CourtBatch, curation.CurationOutputs]:
    b = run_batch(spark, data_dir, store_source=store_source)
    return b, curation.rebuild(spark, b.load.source, b.lookup, b.store)


# ---------------------------------------------------------------- loading


def court_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed export files into the source table with per-file provenance."""
    return run_batch(spark, data_dir, with_lookup=False).load.source


def load_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provenance stamped on each loaded record."""
    src = run_batch(spark, data_dir, with_lookup=False, store_source=False).load.source
    return src.select("file_name", "row_num", "load_id", "source_id", "loaded_at")


def load_ledger_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load ledger after the batch."""
    ledger = run_batch(spark, data_dir, with_lookup=False).load.ledger
    return ledger.select(*[c for c in loading.LEDGER_COLUMNS if c not in ("file_hash", "data_date")])


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed export files rejected for a malformed record."""
    stats = loading.file_record_stats(read_table(spark, data_dir, "court_records"), read_table(spark, data_dir, "landed_files"))
    return loading.load_rejects(stats)


def case_types_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and store the case-type lookup."""
    store = TableStore(new_run_dir(spark, "lookup"))
    return curation.load_case_types(spark, read_table(spark, data_dir, "case_type_lookup"), store, BATCH_AS_OF)


def file_name_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Court name carried by each landed file name."""
    landed = read_table(spark, data_dir, "landed_files")
    return landed.select("file_name", court_from_file_name(F.col("file_name")).alias("court_name"))


def file_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files sharing content, with one canonical file per content hash."""
    from docketry.sources.landing import content_duplicates

    return content_duplicates(read_table(spark, data_dir, "landed_files"))


# ---------------------------------------------------------------- curation stages


def label_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    _, labelled = _labelled(spark, data_dir)
    return labelled.select("source_id", "row_id", "case_type", "subtype")


def route_known(spark: SparkSession, data_dir: str) -> DataFrame:
    _, labelled = _labelled(spark, data_dir)
    return curation.route_known(labelled).select("source_id", "row_id", "case_type", "subtype")


def route_other(spark: SparkSession, data_dir: str) -> DataFrame:
    _, labelled = _labelled(spark, data_dir)
    return curation.route_other(labelled).select("source_id", "row_id", "case_type", "subtype")


def categorize_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    _, labelled = _labelled(spark, data_dir)
    s = F.col("subtype")
    return labelled.select(
        "source_id",
        "subtype",
        curation.category_view(s).alias("category_view"),
        curation.category_strict(s).alias("category_strict"),
        curation.category_broad(s).alias("category_broad"),
    )


def normalize_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows cleaned as the incremental procedures clean them."""
    src = run_batch(spark, data_dir, with_lookup=False, store_source=False).load.source
    cleaned = normalize_nulls(src, CSV_FIELDS, PROCEDURE_SENTINELS, PROCEDURE_NULL_EXEMPT)
    return cleaned.select("source_id", *CSV_FIELDS)


def exclude_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    _, labelled = _labelled(spark, data_dir)
    return curation.branch_a(labelled).select("source_id", "subtype", "court_system", "cjis")


def rescue_exact_case(spark: SparkSession, data_dir: str) -> DataFrame:
    _, labelled = _labelled(spark, data_dir)
    return curation.branch_b1(labelled).select("source_id", "subtype", "court_system")


def rescue_other_case(spark: SparkSession, data_dir: str) -> DataFrame:
    _, labelled = _labelled(spark, data_dir)
    return curation.branch_b2(labelled).select("source_id", "subtype", "court_system")


def parse_filing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    src = run_batch(spark, data_dir, with_lookup=False, store_source=False).load.source
    return src.select("source_id", "filing_date", curation.parse_filing_date(F.col("filing_date")).alias("file_date"))


def project_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    _, labelled = _labelled(spark, data_dir)
    return curation.project_cases(curation.branch_a(labelled), curation.category_view(F.col("subtype")))


def final_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _final(spark, data_dir, curation.FINAL_CASES)


def final_defendants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _final(spark, data_dir, curation.FINAL_DEFENDANTS)


def final_plaintiffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _final(spark, data_dir, curation.FINAL_PLAINTIFFS)


# ---------------------------------------------------------------- party JSON


def parse_party_json(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_duplicate_keys(spark)
    src = run_batch(spark, data_dir, with_lookup=False, store_source=False).load.source
    return json_kinds(src.select("source_id", "defendant", "plaintiff"), ["defendant", "plaintiff"]).select(
        "source_id", "defendant_kind", "plaintiff_kind"
    )


def _defendant_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_duplicate_keys(spark)
    src = run_batch(spark, data_dir, with_lookup=False, store_source=False).load.source
    return explode_json(src.select("source_id", "defendant"), "defendant", "position", "element")


def explode_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    from docketry.functions.json import json_kind

    e = _defendant_elements(spark, data_dir)
    return e.select("source_id", F.col("position").cast("int").alias("position"), json_kind(F.col("element")).alias("element_kind"))


def unpack_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _defendant_elements(spark, data_dir)
    out = unpack_fields(e, "element", PARTY_TEXT_KEYS, PARTY_DATE_KEYS)
    names = [c for c, _ in PARTY_TEXT_KEYS] + [c for c, _, _ in PARTY_DATE_KEYS]
    return out.select("source_id", F.col("position").cast("int").alias("position"), *names)


def case_party_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out = _rebuilt(spark, data_dir)
    d = out.final_defendants.filter(F.col("row_id").isNotNull()).select(
        "row_id", F.col("name").alias("defendant_name"), F.col("city").alias("defendant_city"), F.col("state").alias("defendant_state")
    )
    return out.final_cases.select("row_id", "case_number", "category").join(d, "row_id", "left")


# ---------------------------------------------------------------- reports


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_cases(spark, data_dir)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_share(_cases(spark, data_dir), "category")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_counts(_cases(spark, data_dir), "category", keep_null=True)


def filing_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.date_range(_cases(spark, data_dir), "file_date", ("earliest_case", "latest_case", "total_cases"))


def top_court_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_values(_cases(spark, data_dir), "court_system", 10, keep_null=False)


def top_courts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_values(_cases(spark, data_dir), "court", 10, keep_null=True)


def preview_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five categorised cases, caption cut to 50 characters, in a stated total order."""
    cases = _cases(spark, data_dir).filter(F.col("category").isNotNull())
    ordered = cases.orderBy(
        F.col("row_id").asc_nulls_last(), F.col("case_number").asc_nulls_last(), F.col("file_date").asc_nulls_last(), F.col("category")
    ).limit(5)
    return ordered.select("row_id", "case_number", F.substring("caption", 1, 50).alias("caption"), "case_type", "file_date", "category")


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    b, labelled = _labelled(spark, data_dir)
    allow_duplicate_keys(spark)
    b.store.overwrite(curation.final_cases(labelled), curation.FINAL_CASES)
    return reports.stage_funnel(
        {
            "source_data": b.load.source,
            "label_cases": labelled,
            "limit_by_subtype": curation.route_known(labelled),
            "drop_extras": curation.branch_a(labelled),
            "final_cases": b.store.read(spark, curation.FINAL_CASES),
        }
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    b, labelled = _labelled(spark, data_dir)
    b.store.overwrite(curation.final_cases(labelled), curation.FINAL_CASES)
    total = b.store.read(spark, curation.FINAL_CASES).agg(F.count(F.lit(1)).alias("processed_cases"))
    done = b.load.ledger.filter(F.col("load_status") == STATUS_COMPLETED)
    return (
        done.select("file_name", "load_started_at", F.col("rows_loaded").alias("source_rows"))
        .crossJoin(F.broadcast(total))
        .orderBy(F.col("load_started_at").desc_nulls_last(), "file_name")
    )


def _status_report(ledger: DataFrame) -> DataFrame:
    # Both are wall-clock times without a zone, so the session's zone must not matter.
    seconds = (F.col("load_completed_at") - F.col("load_started_at")).cast("interval second").cast("bigint")
    return ledger.select(
        "file_name",
        "rows_loaded",
        "load_status",
        seconds.alias("duration_seconds"),
        "error_message",
        "load_started_at",
    )


def load_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = run_batch(spark, data_dir, with_lookup=False, store_source=False).load.ledger
    return _status_report(ledger).orderBy(F.col("load_started_at").desc_nulls_last(), "file_name").drop("load_started_at")


def failed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = run_batch(spark, data_dir, with_lookup=False, store_source=False).load.ledger
    failed = _status_report(ledger).filter(F.col("load_status") == STATUS_FAILED)
    return failed.orderBy(F.col("load_started_at").desc_nulls_last(), "file_name").drop("load_started_at")


def court_load_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file: its records and the final case and defendant rows they yield.

    File ids are reduced to distinct (file, row_id) pairs before joining, and the
    output tables to per-row_id counts, so no join multiplies rows by rows.
    """
    b, out = _rebuilt(spark, data_dir)
    src = b.load.source
    files = b.load.stats.filter("bad_records = 0").select("file_name", F.col("total_records").alias("source_rows"))
    ids = src.select("file_name", F.col("id").cast("bigint").alias("row_id")).distinct()
    case_n = out.final_cases.filter(F.col("row_id").isNotNull()).groupBy("row_id").agg(F.count(F.lit(1)).alias("c"))
    def_n = out.final_defendants.filter(F.col("row_id").isNotNull()).groupBy("row_id").agg(F.count(F.lit(1)).alias("d"))
    per_file = (
        ids.join(case_n, "row_id", "left")
        .join(def_n, "row_id", "left")
        .groupBy("file_name")
        .agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("case_rows"), F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("defendant_rows"))
    )
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        "source_rows",
        F.coalesce("case_rows", F.lit(0)).alias("case_rows"),
        F.coalesce("defendant_rows", F.lit(0)).alias("defendant_rows"),
    )


# ---------------------------------------------------------------- rebuild, loader, checks


def _output_counts(out: curation.CurationOutputs) -> DataFrame:
    parts = []
    for name, df in (
        (curation.FINAL_CASES, out.final_cases),
        (curation.FINAL_DEFENDANTS, out.final_defendants),
        (curation.FINAL_PLAINTIFFS, out.final_plaintiffs),
    ):
        parts.append(
            df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct("row_id").alias("distinct_row_ids")).select(
                F.lit(name).alias("table_name"), "total_rows", "distinct_row_ids"
            )
        )
    return quality.union_all(parts)


def curation_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three final tables and report row and distinct case counts."""
    _, out = _rebuilt(spark, data_dir)
    return _output_counts(out)


def _row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)))


CATEGORY_SHARES = "category_shares"


def _run_loader(spark: SparkSession, data_dir: str) -> tuple[CourtBatch, curation.CurationOutputs]:
    """Load lookup and files, rebuild the final tables, and store the category shares of the cases just written."""
    b, out = _rebuilt(spark, data_dir, store_source=True)
    b.store.overwrite(reports.category_share(out.final_cases, "category"), CATEGORY_SHARES)
    return b, out


def loader_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole loader: lookup, files, final tables, category shares and the five load metrics."""
    b, out = _run_loader(spark, data_dir)
    return reports.metrics_as_text(
        {
            "Files Loaded": b.load.ledger.filter(F.col("load_status") == STATUS_COMPLETED).agg(F.count(F.lit(1))),
            "Total Source Rows": _row_count(b.load.source),
            "Processed Cases": _row_count(out.final_cases),
            "Defendants": _row_count(out.final_defendants),
            "Plaintiffs": _row_count(out.final_plaintiffs),
        }
    )


def loader_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category shares that a loader run reports, the largest first."""
    b, _ = _run_loader(spark, data_dir)
    return b.store.read(spark, CATEGORY_SHARES).orderBy(F.col("case_count").desc(), "category")


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of equal status of every case in the loaded exports."""
    return case_reports.status_history(run_batch(spark, data_dir, with_lookup=False, store_source=False).load.source)


def monthly_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly filings of every court and category beside those of the year before."""
    return case_reports.monthly_filings(_cases(spark, data_dir))


def plaintiff_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who files how many cases of which category."""
    allow_duplicate_keys(spark)
    _, labelled = _labelled(spark, data_dir)
    return case_reports.plaintiff_filings(curation.final_cases(labelled), curation.final_parties(labelled, "plaintiff"))


def case_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and changed cases of every loaded export."""
    load = run_batch(spark, data_dir, with_lookup=False, store_source=False).load
    return case_reports.change_feed(load.source, load.stats)


def serial_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants whom the same landlord takes to court for eviction again and again."""
    allow_duplicate_keys(spark)
    _, labelled = _labelled(spark, data_dir)
    parties = [curation.final_parties(labelled, which) for which in ("plaintiff", "defendant")]
    return case_reports.serial_filings(curation.final_cases(labelled), *parties)


RESEARCH_EXTRACT = "research_extract"
RESEARCH_SECRET = "DOCKETRY_RESEARCH_SECRET"


def research_extract(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Cases with their defendants, without names or ids, written as a table.

    The secret comes from the caller or the variable ``DOCKETRY_RESEARCH_SECRET``. Without
    either, a new one is drawn and forgotten, so no other extract has the same tokens.
    """
    allow_duplicate_keys(spark)
    b, labelled = _labelled(spark, data_dir)
    secret = secret or os.environ.get(RESEARCH_SECRET, "").encode() or secrets.token_bytes(32)
    b.store.overwrite(research.research_extract(curation.final_cases(labelled), curation.final_parties(labelled, "defendant"), secret), RESEARCH_EXTRACT)
    return b.store.read(spark, RESEARCH_EXTRACT)


def withdraw_copied_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw copied loads, rebuild the final tables without them, and compare the row counts."""
    b, _ = _rebuilt(spark, data_dir, store_source=True)
    tables = (loading.SOURCE_TABLE, curation.FINAL_CASES, curation.FINAL_DEFENDANTS, curation.FINAL_PLAINTIFFS)

    def counts(name: str) -> DataFrame:
        rows = [b.store.read(spark, t).agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias("table_name"), name) for t in tables]
        return quality.union_all(rows).checkpoint()

    before = counts("rows_before")
    withdrawals.withdraw_copies(spark, b.store, read_table(spark, data_dir, "landed_files"))
    curation.rebuild(spark, b.store.read(spark, loading.SOURCE_TABLE), b.lookup, b.store)
    return before.join(counts("rows_after"), "table_name")


def _required_tables(b: CourtBatch, out: curation.CurationOutputs) -> dict:
    return {
        "source_data": b.load.source,
        "case_types": b.lookup,
        "final_cases": out.final_cases,
        "final_defendants": out.final_defendants,
        "final_plaintiffs": out.final_plaintiffs,
    }


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    b, out = _rebuilt(spark, data_dir)
    return quality.check_row_counts(spark, _required_tables(b, out), ROW_COUNT_THRESHOLDS)


def _null_checks(out: curation.CurationOutputs) -> DataFrame:
    return quality.union_all(
        [
            quality.check_no_nulls(out.final_cases, "row_id", "cases_null_row_id"),
            quality.check_null_share(out.final_cases, "category", "cases_null_category"),
            quality.check_no_nulls(out.final_defendants, "row_id", "defendants_null_row_id"),
            quality.check_no_nulls(out.final_plaintiffs, "row_id", "plaintiffs_null_row_id"),
        ]
    )


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out = _rebuilt(spark, data_dir)
    return _null_checks(out)


def check_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out = _rebuilt(spark, data_dir)
    return quality.check_linkage(out.final_cases, out.final_defendants, out.final_plaintiffs)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_duplicates(_cases(spark, data_dir))


def verify_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post-load verification report: presence, counts, NULLs, duplicates and linkage."""
    b, out = _rebuilt(spark, data_dir, store_source=True)
    tables = _required_tables(b, out)
    present = sum(b.store.try_read(spark, name) is not None for name in tables)
    checks = [
        spark.range(1).select(
            F.lit("tables_present").alias("check_name"),
            F.lit("all").alias("subject"),
            F.lit(float(present)).alias("measured"),
            F.lit(quality.PASS if present == len(tables) else quality.FAIL).alias("status"),
        )
    ]
    counts = quality.check_row_counts(spark, tables, ROW_COUNT_THRESHOLDS)
    checks.append(counts.select(F.lit("row_count").alias("check_name"), F.col("table_name").alias("subject"), F.col("row_count").cast("double").alias("measured"), "status"))
    nulls = _null_checks(out).filter(F.col("check_name").isin("cases_null_row_id", "cases_null_category"))
    checks.append(
        nulls.select(
            F.when(F.col("check_name") == "cases_null_row_id", "null_row_id").otherwise("null_category").alias("check_name"),
            F.lit("final_cases").alias("subject"),
            F.col("null_count").cast("double").alias("measured"),
            "status",
        )
    )
    dup = quality.check_duplicates(out.final_cases)
    checks.append(dup.select(F.lit("duplicate_row_id").alias("check_name"), F.lit("final_cases").alias("subject"), F.col("duplicate_count").cast("double").alias("measured"), "status"))
    link = quality.check_linkage(out.final_cases, out.final_defendants, out.final_plaintiffs)
    names = {"cases_with_defendants": "linkage_defendants", "cases_with_plaintiffs": "linkage_plaintiffs", "cases_with_both": "linkage_both"}
    mapped = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    checks.append(
        link.select(
            mapped[F.col("metric")].alias("check_name"),
            F.lit("final_cases").alias("subject"),
            F.col("percentage").alias("measured"),
            F.when(F.col("percentage").isNotNull() & (F.col("percentage") > 0), quality.PASS).otherwise(quality.WARN).alias("status"),
        )
    )
    return quality.union_all(checks)


# ---------------------------------------------------------------- incremental


def _incremental_candidates(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    b = run_batch(spark, data_dir)
    loads = incremental.completed_loads(b.load.ledger)
    cases = incremental.new_cases(b.load.source, b.lookup, loads, None, mode, BATCH_AS_OF)
    b.store.overwrite(cases, incremental.CASES)
    return b.store.read(spark, incremental.CASES).select(*incremental.INCREMENTAL_CASE_COLUMNS)


def incremental_cases_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental_candidates(spark, data_dir, incremental.STRICT)


def incremental_cases_broad(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental_candidates(spark, data_dir, incremental.BROAD)


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed loads still to process: cases are those earlier completed loads gave."""
    b = run_batch(spark, data_dir)
    prior = read_table(spark, data_dir, "load_ledger")
    earlier = incremental.completed_loads(prior)
    earlier_cases = incremental.new_cases(b.load.source, b.lookup, earlier, None, incremental.BROAD, BATCH_AS_OF)
    return incremental.pending_loads(b.load.ledger, b.load.source, earlier_cases).select("load_id", "file_name")


def rows_of_known_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    b = run_batch(spark, data_dir)
    loads = incremental.completed_loads(b.load.ledger)
    cases = incremental.new_cases(b.load.source, b.lookup, loads, None, incremental.BROAD, BATCH_AS_OF)
    return incremental.rows_of_known_cases(b.load.source, loads, cases).select("source_id", "row_id", "load_id")


def _incremental_parties(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    b = run_batch(spark, data_dir)
    result = incremental.process_pending(spark, b.store, b.load.source, b.lookup, b.load.ledger, incremental.BROAD, BATCH_AS_OF)
    return getattr(result, which).select("row_id", *[c for c, _ in PARTY_TEXT_KEYS], "removal_date", F.col("load_id").cast("bigint"))


def incremental_defendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defendants of all rows of the processed loads whose case is known, with their load."""
    return _incremental_parties(spark, data_dir, incremental.DEFENDANTS)


def incremental_plaintiffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plaintiffs of all rows of the processed loads whose case is known, with their load."""
    return _incremental_parties(spark, data_dir, incremental.PLAINTIFFS)


def incremental_case_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    b = run_batch(spark, data_dir)
    result = incremental.process_pending(spark, b.store, b.load.source, b.lookup, b.load.ledger, incremental.BROAD, BATCH_AS_OF)
    return result.report


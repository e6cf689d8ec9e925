"""Loading, incremental processing and CSV reading on the given tables and on made-up files."""

import os
import tempfile

from pyspark.sql import functions as F

from docketry.plans import catalog, court_jobs, incremental
from docketry.sources.store import TableStore
from docketry.sources.tables import read_table
from docketry.sources.workspace import new_run_dir


def test_incremental_processing_reruns_add_nothing(spark, sf001):
    b = court_jobs.run_batch(spark, sf001)
    first = {r.target: r.rows_added for r in incremental.process_pending(spark, b.store, b.load.source, b.lookup, b.load.ledger, "broad", "2025-01-01").report.collect()}
    assert first["cases"] > 0 and first["defendants"] > 0
    second = incremental.process_pending(spark, b.store, b.load.source, b.lookup, b.load.ledger, "broad", "2025-01-01")
    again = {r.target: r.rows_added for r in second.report.collect()}
    assert again["cases"] == 0 and again["defendants"] == 0 and again["plaintiffs"] == 0
    cases = second.cases
    assert cases.select("row_id").distinct().count() == cases.count()
    assert second.defendants.count() == first["defendants"]


def test_a_run_stopped_after_its_cases_still_adds_all_parties(spark, sf001):
    b = court_jobs.run_batch(spark, sf001)
    whole = incremental.process_pending(spark, b.store, b.load.source, b.lookup, b.load.ledger, "broad", "2025-01-01")
    stopped = TableStore(new_run_dir(spark, "stopped-run"))
    stopped.append(whole.cases, incremental.CASES)
    resumed = incremental.process_pending(spark, stopped, b.load.source, b.lookup, b.load.ledger, "broad", "2025-01-01")
    for one, other in ((whole.cases, resumed.cases), (whole.defendants, resumed.defendants), (whole.plaintiffs, resumed.plaintiffs)):
        assert one.count() == other.count() and one.exceptAll(other.select(one.columns)).isEmpty()


def test_strict_cases_are_known_subtypes_of_broad_ids(spark, sf001):
    strict = court_jobs.incremental_cases_strict(spark, sf001)
    broad = court_jobs.incremental_cases_broad(spark, sf001)
    assert strict.select("row_id").distinct().count() == strict.count()
    assert strict.join(broad, "row_id", "left_anti").count() == 0
    cats = {r.category for r in strict.select("category").distinct().collect()}
    assert cats <= {"DEBT", "EVICTION", "POSSIBLE DEBT", "POSSIBLE EVICTION", "UNDETERMINED"}


def test_dataset_upsert_takes_fields_of_one_latest_live_record(spark, sf001):
    harvest = read_table(spark, sf001, "catalog_harvest")
    live = catalog.live_records(harvest)
    latest = live.groupBy("source_identifier").agg(F.max("harvested_at").alias("m"))
    cands = live.join(latest, "source_identifier").filter(F.col("harvested_at") == F.col("m")).select(
        "source_identifier", "title", "description", F.lower("agency_name").alias("agency_key"), "landing_page", "license", "public_access_level"
    )
    ds = catalog.dataset_upsert(harvest)
    matched = ds.join(cands, [ds[c].eqNullSafe(cands[c]) for c in cands.columns], "left_semi")
    assert matched.count() == ds.count() == live.select("source_identifier").distinct().count()


def test_odd_tables_load_and_bad_lookup_fails(spark, data_root):
    import pytest

    from docketry.plans.curation import LookupKeyError

    odd = os.path.join(data_root, "odd")
    src = court_jobs.court_file_load(spark, odd)
    assert src.count() > 0 and src.select("source_id").distinct().count() == src.count()
    with pytest.raises(LookupKeyError):
        court_jobs.case_types_load(spark, odd)


def test_only_texts_of_parties_are_kept_between_steps(spark, data_root, monkeypatch):
    written = {}
    monkeypatch.setattr(TableStore, "overwrite", lambda self, df, table, write=TableStore.overwrite: (written.update({table: df.columns}), write(self, df, table)))
    b = court_jobs.run_batch(spark, os.path.join(data_root, "sf0.001"))
    incremental.process_pending(spark, b.store, b.load.source, b.lookup, b.load.ledger, "broad", "2025-01-01")
    assert written["rows"] == ["row_id", "load_id", "defendant", "plaintiff"]

"""Each job equals its reference SQL on the sf0.01 tables, row for row."""

import pytest

from docketry.plans import catalog_jobs, catalog_sql, court_jobs, court_sql, governance_jobs
from tests.compare import duck, rows_of, rows_of_sql

CASES = {
    "load_rejects": (court_jobs.load_rejects, court_sql.LOAD_REJECTS_SQL),
    "file_name_metadata": (court_jobs.file_name_metadata, court_sql.FILE_NAME_METADATA_SQL),
    "file_dedup": (court_jobs.file_dedup, court_sql.FILE_DEDUP_SQL),
    "case_types_load": (court_jobs.case_types_load, court_sql.CASE_TYPES_LOAD_SQL),
    "load_ledger_update": (court_jobs.load_ledger_update, court_sql.LOAD_LEDGER_UPDATE_SQL),
    "final_cases": (court_jobs.final_cases, court_sql.FINAL_CASES_SQL),
    "project_cases": (court_jobs.project_cases, court_sql.PROJECT_CASES_SQL),
    "category_counts": (court_jobs.category_counts, court_sql.CATEGORY_COUNTS_SQL),
    "category_share": (court_jobs.category_share, court_sql.CATEGORY_SHARE_SQL),
    "filing_date_range": (court_jobs.filing_date_range, court_sql.FILING_DATE_RANGE_SQL),
    "top_courts": (court_jobs.top_courts, court_sql.TOP_COURTS_SQL),
    "top_court_systems": (court_jobs.top_court_systems, court_sql.TOP_COURT_SYSTEMS_SQL),
    "check_duplicates": (court_jobs.check_duplicates, court_sql.CHECK_DUPLICATES_SQL),
    "stage_funnel": (court_jobs.stage_funnel, court_sql.STAGE_FUNNEL_SQL),
    "seed_terms_load": (catalog_jobs.seed_terms_load, catalog_sql.SEED_TERMS_LOAD_SQL),
    "policy_seed_load": (catalog_jobs.policy_seed_load, catalog_sql.POLICY_SEED_LOAD_SQL),
    "dataset_tag_links": (catalog_jobs.dataset_tag_links, catalog_sql.DATASET_TAG_LINKS_SQL),
    "tag_insert_ignore": (catalog_jobs.tag_insert_ignore, catalog_sql.TAG_INSERT_IGNORE_SQL),
    "check_column_rules": (catalog_jobs.check_column_rules, catalog_sql.CHECK_COLUMN_RULES_SQL),
    "access_request_view": (catalog_jobs.access_request_view, catalog_sql.ACCESS_REQUEST_VIEW_SQL),
    "table_usage": (governance_jobs.table_usage, catalog_sql.TABLE_USAGE_SQL),
    "lineage_edges": (governance_jobs.lineage_edges, catalog_sql.LINEAGE_EDGES_SQL),
    "lineage_closure": (governance_jobs.lineage_closure, catalog_sql.LINEAGE_CLOSURE_SQL),
    "upstream_closure": (governance_jobs.upstream_closure, f"SELECT node, root, hops FROM ({catalog_sql.LINEAGE_CLOSURE_SQL})"),
    "metadata_resync": (governance_jobs.metadata_resync, catalog_sql.METADATA_RESYNC_SQL),
    "change_impact": (governance_jobs.change_impact, catalog_sql.CHANGE_IMPACT_SQL),
    "case_status_history": (court_jobs.case_status_history, court_sql.CASE_STATUS_HISTORY_SQL),
    "monthly_filings": (court_jobs.monthly_filings, court_sql.MONTHLY_FILINGS_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    got = rows_of(job(spark, sf001))
    want = rows_of_sql(con, sql)
    assert got == want, f"{name}: only spark {list((got - want).items())[:3]}; only sql {list((want - got).items())[:3]}"

"""Governance catalog jobs over a folder of raw tables.

Each job takes ``(spark, data_dir)``, reads the harvest, policy register, seed
terms, steward roster and access requests from ``data_dir`` and returns its
result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.operators import quality
from docketry.plans import catalog, catalog_apply, catalog_reports, curation
from docketry.plans.court_rules import LEDGER_STATUSES
from docketry.sources.portal_pages import harvest_records, parse_pages
from docketry.sources.store import TableStore
from docketry.sources.tables import read_table
from docketry.sources.versions import VersionedTables
from docketry.sources.workspace import new_run_dir

BATCH_AS_OF = "2025-01-01 00:00:00"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def seed_terms_load(spark, data_dir):
    return catalog.seed_terms_load(_t(spark, data_dir, "seed_terms"))


def policy_seed_load(spark, data_dir):
    p = catalog.policy_seed_load(_t(spark, data_dir, "policy_register"))
    return p.select("policy_key", "policy_name", "policy_type", "authority", "effective_date", "review_cycle_days", "clause_count")


def agency_upsert(spark, data_dir):
    return catalog.agency_upsert(_t(spark, data_dir, "catalog_harvest"))


def dataset_upsert(spark, data_dir):
    return catalog.dataset_upsert(_t(spark, data_dir, "catalog_harvest"))


def tag_insert_ignore(spark, data_dir):
    return catalog.tag_insert_ignore(_t(spark, data_dir, "catalog_harvest")).select("tag_key", "tag_type", "name")


def dataset_tag_links(spark, data_dir):
    return catalog.dataset_tag_links(_t(spark, data_dir, "catalog_harvest"))


def distribution_insert_if_absent(spark, data_dir):
    return catalog.distribution_insert_if_absent(_t(spark, data_dir, "catalog_harvest"))


def dataset_policy_links(spark, data_dir):
    return catalog.dataset_policy_links(_t(spark, data_dir, "catalog_harvest"), _t(spark, data_dir, "policy_register"))


def dataset_marking_links(spark, data_dir):
    return catalog.dataset_marking_links(_t(spark, data_dir, "catalog_harvest"), _t(spark, data_dir, "seed_terms"))


def person_merge(spark, data_dir):
    return catalog.person_merge(_t(spark, data_dir, "steward_roster"))


def resolve_role_keys(spark, data_dir):
    return catalog.resolve_role_keys(
        _t(spark, data_dir, "steward_roster"), _t(spark, data_dir, "seed_terms"), _t(spark, data_dir, "catalog_harvest")
    )


def apply_defaults(spark, data_dir):
    return catalog.apply_defaults(resolve_role_keys(spark, data_dir), catalog.assignment_defaults(BATCH_AS_OF))


def role_assignments(spark, data_dir):
    return catalog.role_assignments(
        _t(spark, data_dir, "steward_roster"), _t(spark, data_dir, "seed_terms"), _t(spark, data_dir, "catalog_harvest"), BATCH_AS_OF
    )


def access_request_view(spark, data_dir):
    return catalog.access_request_view(_t(spark, data_dir, "access_requests"), _t(spark, data_dir, "catalog_harvest"))


def permissible_uses(spark, data_dir):
    return catalog.permissible_uses(_t(spark, data_dir, "policy_register"), _t(spark, data_dir, "catalog_harvest"))


def dataset_catalog(spark, data_dir):
    return catalog.dataset_catalog(
        _t(spark, data_dir, "catalog_harvest"), _t(spark, data_dir, "policy_register"), _t(spark, data_dir, "seed_terms")
    )


def governance_coverage(spark, data_dir):
    """Datasets of each agency without policy, marking or steward, and its waiting access requests."""
    return catalog_reports.governance_coverage(
        dataset_upsert(spark, data_dir), dataset_policy_links(spark, data_dir), dataset_marking_links(spark, data_dir),
        role_assignments(spark, data_dir), access_request_view(spark, data_dir), BATCH_AS_OF,
    )


def access_control_export(spark, data_dir):
    """Markings and approved readers of every catalogued file."""
    return catalog_reports.access_control_export(
        dataset_upsert(spark, data_dir), distribution_insert_if_absent(spark, data_dir), dataset_marking_links(spark, data_dir), access_request_view(spark, data_dir)
    )


def cascade_delete_withdrawn(spark, data_dir):
    """Delete withdrawn datasets with everything that references them.

    Returns the deleted identifiers; the cascaded tables are written to a store
    and checked to hold no reference to a deleted dataset.
    """
    harvest = _t(spark, data_dir, "catalog_harvest")
    tables = catalog.catalog_before_withdrawal(
        harvest,
        _t(spark, data_dir, "policy_register"),
        _t(spark, data_dir, "seed_terms"),
        _t(spark, data_dir, "steward_roster"),
        _t(spark, data_dir, "access_requests"),
        BATCH_AS_OF,
    )
    gone = catalog.withdrawn_datasets(harvest).checkpoint()
    after = catalog.cascade_delete(tables, "dataset", "source_identifier", gone)
    store = TableStore(new_run_dir(spark, "catalog-cascade"))
    for name, df in after.items():
        store.overwrite(df, name)
    return gone


def _batch(spark, data_dir) -> catalog_apply.Batch:
    return catalog_apply.Batch(*(_t(spark, data_dir, name) for name in ("catalog_harvest", "policy_register", "seed_terms", "steward_roster", "access_requests")))


def _apply(spark, batch: catalog_apply.Batch) -> dict[str, DataFrame]:
    return catalog_apply.apply_batch(spark, VersionedTables(new_run_dir(spark, "catalog")), batch, BATCH_AS_OF)


def catalog_batch_apply(spark, data_dir):
    """Apply the harvest, policies and terms to an empty catalog and return its datasets."""
    batch = _batch(spark, data_dir)
    batch.roster, batch.requests = batch.roster.limit(0), batch.requests.limit(0)
    return _apply(spark, batch)["dataset"]


def catalog_full_apply(spark, data_dir):
    """Apply everything that arrived to an empty catalog and report what each dataset holds."""
    return catalog_apply.dataset_contents(_apply(spark, _batch(spark, data_dir)))


def policy_delete_cascade(spark, data_dir, policy_type: str = "privacy"):
    """Delete the policies of one type with their clauses, links, uses and conditions of use.

    The five tables are stored before and after; returns how many rows each lost and kept.
    """
    harvest = _t(spark, data_dir, "catalog_harvest")
    store = VersionedTables(new_run_dir(spark, "policies"))
    change = store.begin(spark)
    for table, rows in catalog_apply.policy_tables(_t(spark, data_dir, "policy_register"), catalog.dataset_upsert(harvest)).items():
        change.write(table, rows)
    change.write("dataset_policy", catalog_apply.policy_links(catalog.live_records(harvest), change.written["policy"]))
    change.commit()
    return catalog_apply.delete_policies(spark, store, policy_type)


def check_foreign_keys(spark, data_dir):
    """Non-NULL references in the catalog inputs that have no parent."""
    harvest = _t(spark, data_dir, "catalog_harvest")
    seed = _t(spark, data_dir, "seed_terms")
    datasets = catalog.dataset_upsert(harvest).select("source_identifier")
    live = catalog.live_records(harvest)
    conds = (
        _t(spark, data_dir, "policy_register")
        .select(F.explode("uses").alias("u"))
        .select(F.explode("u.conditions").alias("c"))
    )
    policy_names = catalog.policy_seed_load(_t(spark, data_dir, "policy_register")).select("policy_name")
    markings = catalog.seeded_names(seed, catalog.SECURITY_MARKING).select("name")
    roles = catalog.seeded_names(seed, catalog.GOVERNANCE_ROLE).select("name")
    roster = _t(spark, data_dir, "steward_roster")
    return quality.union_all(
        [
            quality.orphan_count(roster, F.col("dataset_source_identifier"), datasets, "roster_dataset"),
            quality.orphan_count(_t(spark, data_dir, "access_requests"), F.col("dataset_source_identifier"), datasets, "request_dataset"),
            quality.orphan_count(conds, F.col("c.dataset_source_identifier"), datasets, "condition_dataset"),
            quality.orphan_count(live.select(F.explode("policies").alias("p")), F.col("p.policy_name"), policy_names, "harvest_policy"),
            quality.orphan_count(live.select(F.explode("markings").alias("m")), F.col("m.marking_name"), markings, "harvest_marking"),
            quality.orphan_count(roster, F.col("role_name"), roles, "roster_role"),
        ]
    )


def check_column_rules(spark, data_dir):
    """NOT NULL and allowed-value violations in the ledger and catalog inputs."""
    ledger = quality.rule_violations(
        _t(spark, data_dir, "load_ledger"), {"ledger_status_allowed": quality.allowed_values_rule(F.col("load_status"), LEDGER_STATUSES)}
    )
    harvest = quality.rule_violations(
        _t(spark, data_dir, "catalog_harvest"),
        {
            "harvest_title_not_null": quality.not_null_rule(F.col("title")),
            "harvest_identifier_not_null": quality.not_null_rule(F.col("source_identifier")),
        },
    )
    policy = quality.rule_violations(_t(spark, data_dir, "policy_register"), {"policy_type_not_null": quality.not_null_rule(F.col("policy_type"))})
    roster = quality.rule_violations(_t(spark, data_dir, "steward_roster"), {"roster_full_name_not_null": quality.not_null_rule(F.col("full_name"))})
    requests = quality.rule_violations(
        _t(spark, data_dir, "access_requests"),
        {
            "request_requested_by_not_null": quality.not_null_rule(F.col("requested_by")),
            "request_dataset_not_null": quality.not_null_rule(F.col("dataset_source_identifier")),
        },
    )
    return quality.union_all([ledger, harvest, policy, roster, requests])


def check_unique_keys(spark, data_dir):
    """Values of declared unique keys held by two or more rows, inputs and outputs alike."""
    from docketry.plans import court_jobs

    lookup = curation.clean_lookup(_t(spark, data_dir, "case_type_lookup"), BATCH_AS_OF)
    try:
        cases = [quality.unique_key_violations(court_jobs.final_cases(spark, data_dir), "final_cases", "row_id", [F.col("row_id")])]
    except curation.LookupKeyError:  # the lookup's own violations, listed below, leave no final cases to check
        cases = []
    return quality.union_all(
        [
            quality.unique_key_violations(_t(spark, data_dir, "policy_register"), "policy_register", "lower(policy_name)", [F.lower("policy_name")]),
            quality.unique_key_violations(_t(spark, data_dir, "seed_terms"), "seed_terms", "term_kind|lower(name)", [F.col("term_kind"), F.lower("name")]),
            quality.unique_key_violations(
                _t(spark, data_dir, "steward_roster"), "steward_roster", "lower(email)", [F.lower("email")], F.col("email").isNotNull()
            ),
            quality.unique_key_violations(lookup, "case_types", "case_type|subtype", [F.col("case_type"), F.col("subtype")]),
            *cases,
        ]
    )


def harvest_saved_pages(spark, pages):
    """Write the packages of saved portal pages as harvest records, and the unsound pages, with the reason, as a second table."""
    store = TableStore(new_run_dir(spark, "portal-pages"))
    parsed = parse_pages(pages)
    store.overwrite(harvest_records(parsed), "harvest_records")
    store.overwrite(parsed.filter("reason IS NOT NULL").drop("packages"), "unsound_pages")
    return store.read(spark, "harvest_records"), store.read(spark, "unsound_pages")

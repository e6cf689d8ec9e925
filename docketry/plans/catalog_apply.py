"""Applying a batch of harvested records, policies, terms, stewards and access requests to the stored catalog.

All tables are written parents first, with ids derived from natural keys, and
readers see the whole batch at once. Batches are applied in the order of their times.
Applying one again changes nothing but ``updated_at``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions.dates import timestamp_ntz_lit
from docketry.functions.ids import key_uuid
from docketry.operators.cascade import Reference, delete_cascade
from docketry.operators.merge import upsert
from docketry.plans import catalog
from docketry.sources.versions import VersionedTables

KEYS = {
    "agency": "agency_id", "policy": "policy_id", "policy_clause": "policy_clause_id", "permissible_use": "permissible_use_id",
    "permissible_use_condition": "condition_id", "security_marking": "security_marking_id", "governance_role": "governance_role_id",
    "tag": "tag_id", "dataset": "dataset_id", "dataset_tag": "dataset_tag_id", "distribution": "distribution_id",
    "dataset_policy": "dataset_policy_id", "dataset_security_marking": "dataset_marking_id", "person": "person_id",
    "role_assignment": "role_assignment_id", "data_access_request": "request_id", "decision_log": "decision_log_id",
}
REFERENCES = (
    Reference("dataset", "agency_id", "agency", cascade=False),
    Reference("policy_clause", "policy_id", "policy"),
    Reference("permissible_use", "policy_id", "policy"),
    Reference("dataset_policy", "policy_id", "policy"),
    Reference("permissible_use_condition", "permissible_use_id", "permissible_use"),
    Reference("dataset_security_marking", "security_marking_id", "security_marking"),
    Reference("role_assignment", "governance_role_id", "governance_role"),
    Reference("role_assignment", "person_id", "person"),
    Reference("dataset_tag", "tag_id", "tag"),
    *(Reference(child, "dataset_id", "dataset") for child in (
        "dataset_tag", "distribution", "dataset_policy", "dataset_security_marking", "permissible_use_condition", "role_assignment", "data_access_request",
    )),
    Reference("decision_log", "dataset_id", "dataset", cascade=False),
    Reference("decision_log", "related_request", "data_access_request", cascade=False),
    Reference("data_access_request", "decision_log_id", "decision_log", cascade=False),
)


@dataclass
class Batch:
    """What arrived: each table may be empty."""

    harvest: DataFrame
    register: DataFrame
    seed: DataFrame
    roster: DataFrame
    requests: DataFrame


def with_repeat_ids(rows: DataFrame, id_col: str, identity: list[str] | None = None) -> DataFrame:
    """Rows with an id from the values that identify them; rows that share these are numbered.

    Equal rows are counted before they are numbered, so a row that repeats often fills no task.
    """
    identity = identity or rows.columns
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*identity).orderBy(*rows.columns)) - F.col("_n")
    numbered = counted.withColumn("_before", before).withColumn("_k", F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_n"))))
    return numbered.select(key_uuid(*map(F.col, identity), F.col("_k"), namespace=id_col).alias(id_col), *rows.columns)


def add_new(current: DataFrame | None, rows: DataFrame, key: str) -> DataFrame:
    """The table with the rows whose key it lacks; its own rows stay as they are."""
    return rows if current is None else current.unionByName(rows.join(current.select(key), key, "left_anti"))


def dataset_id(identifier: str) -> Column:
    return F.when(F.col(identifier).isNotNull(), key_uuid(F.col(identifier), namespace="dataset"))


def policy_tables(register: DataFrame, datasets: DataFrame) -> dict[str, DataFrame]:
    """Policies with their clauses, permissible uses and conditions of use, each with the id of its parent.

    Conditions that name a dataset outside ``datasets`` are left out.
    """
    id_of_name = key_uuid(F.lower("policy_name"), namespace="policy").alias("policy_id")
    policies = catalog.policy_seed_load(register)
    uses = catalog.uses_with_conditions(register, datasets).select(
        key_uuid(F.col("policy_name"), F.lower("use_case"), namespace="use").alias("permissible_use_id"), id_of_name, "use_case", "description", "requires_approval", "approval_authority", "conditions"
    )
    conditions = uses.select("permissible_use_id", F.posexplode("conditions").alias("place", "c")).select("permissible_use_id", "place", "c.*")
    clauses = policies.select(id_of_name, F.posexplode("clauses").alias("place", "c")).select("policy_id", "place", "c.*")
    return {
        "policy": policies.select(id_of_name, "policy_name", "policy_type", "authority", "summary", "effective_date", "review_cycle_days"),
        "policy_clause": clauses.select(key_uuid(F.col("policy_id"), F.col("place"), namespace="clause").alias("policy_clause_id"), "policy_id", "clause_number", "clause_text"),
        "permissible_use": uses.drop("conditions"),
        "permissible_use_condition": conditions.select(
            key_uuid(F.col("permissible_use_id"), F.col("place"), namespace="condition").alias("condition_id"), "permissible_use_id",
            dataset_id("source_identifier").alias("dataset_id"), "condition_type", "condition_value", "condition_text", "enforced_by",
        ),
    }


def policy_links(live: DataFrame, policies: DataFrame) -> DataFrame:
    """Links from datasets to the policies that their records name exactly."""
    links = catalog.named_links(live, "policies", "policy_name", policies.select("policy_name"), ("applied_by", "justification"))
    linked = links.join(policies.select("policy_name", "policy_id"), "policy_name").select(dataset_id("source_identifier").alias("dataset_id"), "policy_id", "applied_by", "justification")
    return linked.withColumn("dataset_policy_id", key_uuid(F.col("dataset_id"), F.col("policy_id"), namespace="dataset_policy"))


def without_withdrawn(current: dict[str, DataFrame], harvest: DataFrame) -> dict[str, DataFrame]:
    """The stored tables less the datasets that were withdrawn since their last record, and all that depends on them."""
    if "dataset" not in current:
        return current
    stored = current["dataset"]
    gone = stored.join(catalog.latest_withdrawals(harvest), "source_identifier").filter("withdrawn_at >= harvested_at").select("dataset_id")
    return delete_cascade(current, KEYS, REFERENCES, "dataset", gone.checkpoint())


def apply_batch(spark: SparkSession, store: VersionedTables, batch: Batch, as_of) -> dict[str, DataFrame]:
    """Apply a batch to the catalog in ``store`` and return all of its tables.

    Rows that name a parent which isn't stored are left out. Datasets that the batch
    withdraws go first, with their dependents; later records of the same batch bring them back.
    """
    now, change = timestamp_ntz_lit(as_of), store.begin(spark)
    current = without_withdrawn(store.read_all(spark), batch.harvest)
    live = catalog.live_records(batch.harvest)

    def merge(table: str, rows: DataFrame, updated: list[str]) -> DataFrame:
        stamped = rows.withColumns({"created_at": now, "updated_at": now})
        return change.write(table, upsert(current.get(table), stamped, KEYS[table], updated, "updated_at", now))

    def insert(table: str, rows: DataFrame) -> DataFrame:
        return change.write(table, add_new(current.get(table), rows, KEYS[table]))

    merge("agency", catalog.agency_upsert(batch.harvest).withColumn("agency_id", key_uuid(F.col("agency_key"), namespace="agency")), ["acronym", "contact_email"])
    latest = live.groupBy("source_identifier").agg(F.max("harvested_at").alias("harvested_at"))
    harvested = catalog.dataset_upsert(batch.harvest).join(latest, "source_identifier").withColumns(
        {"dataset_id": dataset_id("source_identifier"), "agency_id": F.when(F.col("agency_key").isNotNull(), key_uuid(F.col("agency_key"), namespace="agency"))}
    )
    datasets = merge("dataset", harvested, [*catalog.DATASET_FIELDS, "agency_id", "harvested_at"])
    stored_id = datasets.select("dataset_id")

    terms = catalog.seed_terms_load(batch.seed).select("term_kind", "name", "description", "level", key_uuid(F.col("term_kind"), F.col("term_key"), namespace="term").alias("id"))
    roles, markings = (
        insert(table, terms.filter(F.col("term_kind") == table).withColumnRenamed("id", KEYS[table]).drop("term_kind")) for table in (catalog.GOVERNANCE_ROLE, catalog.SECURITY_MARKING)
    )
    seeded = policy_tables(batch.register, datasets.select("source_identifier"))
    if "policy" in current:  # a policy that is stored keeps its own clauses and uses
        known = current["policy"].select("policy_id")
        seeded = {t: df.join(known, "policy_id", "left_anti") if "policy_id" in df.columns else df for t, df in seeded.items()}
        seeded["permissible_use_condition"] = seeded["permissible_use_condition"].join(seeded["permissible_use"].select("permissible_use_id"), "permissible_use_id", "left_semi")
    policies = [insert(table, rows) for table, rows in seeded.items()][0]

    tag_id = key_uuid(F.col("tag_key"), F.col("tag_type"), namespace="tag")
    insert("tag", catalog.tag_insert_ignore(batch.harvest).withColumn("tag_id", tag_id))
    tagged = catalog.dataset_tag_links(batch.harvest).select(dataset_id("source_identifier").alias("dataset_id"), tag_id.alias("tag_id"), "tag_source")
    insert("dataset_tag", tagged.withColumn("dataset_tag_id", key_uuid(*map(F.col, tagged.columns), namespace="dataset_tag")))
    insert("dataset_policy", policy_links(live, policies))
    marked = catalog.named_links(live, "markings", "marking_name", markings.select("name"), ("assigned_by", "rationale"))
    marked = marked.join(markings.select(F.col("name").alias("marking_name"), "security_marking_id"), "marking_name").withColumn("dataset_id", dataset_id("source_identifier"))
    insert("dataset_security_marking", marked.select(
        key_uuid(F.col("dataset_id"), F.col("security_marking_id"), namespace="dataset_marking").alias("dataset_marking_id"), "dataset_id", "security_marking_id", "assigned_by", "rationale",
    ))
    files = catalog.distribution_insert_if_absent(batch.harvest).withColumn("dataset_id", dataset_id("source_identifier")).drop("source_identifier")
    files = with_repeat_ids(files, "distribution_id")
    if "distribution" in current:
        files = files.join(current["distribution"].select("dataset_id", "download_url").distinct(), ["dataset_id", "download_url"], "left_anti")
    insert("distribution", files)

    people = catalog.person_merge(batch.roster)
    loose = with_repeat_ids(people.filter("email_key IS NULL"), "person_id")
    merge("person", people.filter("email_key IS NOT NULL").withColumn("person_id", key_uuid(F.col("email_key"), namespace="person")).unionByName(loose), ["full_name", "organization"])
    assigned = batch.roster.filter("email IS NOT NULL").join(roles.select(F.col("name").alias("role_name"), "governance_role_id"), "role_name").select(
        "governance_role_id", key_uuid(F.lower("email"), namespace="person").alias("person_id"), dataset_id("dataset_source_identifier").alias("dataset_id"), "scope", "start_date", "end_date", "assigned_by",
    )
    assigned = assigned.join(stored_id, "dataset_id", "left_semi").unionByName(assigned.filter("dataset_id IS NULL"))
    assigned = with_repeat_ids(assigned, "role_assignment_id")  # before the defaults, which depend on the day
    insert("role_assignment", catalog.apply_defaults(assigned, catalog.assignment_defaults(as_of)))

    asked = batch.requests.select(
        "request_ref", dataset_id("dataset_source_identifier").alias("dataset_id"), "requested_by", "requested_on", "purpose", "status", "decision.*"
    ).join(stored_id, "dataset_id", "left_semi")
    asked = with_repeat_ids(asked, "request_id", ["request_ref", "dataset_id", "requested_by", "requested_on"])
    asked = asked.withColumn("decision_log_id", F.when(F.col("decision_type").isNotNull(), key_uuid(F.col("request_id"), namespace="decision")))
    decisions = ["decision_type", "decision_text", "decided_by", "decided_on"]
    merge("decision_log", asked.filter("decision_log_id IS NOT NULL").select("decision_log_id", "dataset_id", F.col("request_id").alias("related_request"), *decisions), decisions)
    merge("data_access_request", asked.drop(*decisions), ["purpose", "status", "decision_log_id"])
    change.commit()
    return change.written


def delete_policies(spark: SparkSession, store: VersionedTables, policy_type: str) -> DataFrame:
    """Delete the stored policies of a type with all that depends on them, and count rows deleted and left per table."""
    before = store.read_all(spark)
    gone = before["policy"].filter(F.col("policy_type") == policy_type).select("policy_id")
    change = store.begin(spark)
    for table, rows in delete_cascade(before, KEYS, REFERENCES, "policy", gone).items():
        change.write(table, rows)
    change.commit()

    def count(df: DataFrame, table: str, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(table).alias("table_name"), name)

    counts = [count(before[t], t, "before").join(count(change.written[t], t, "remaining_rows"), "table_name") for t in before]
    return reduce(DataFrame.unionByName, counts).select("table_name", (F.col("before") - F.col("remaining_rows")).alias("deleted_rows"), "remaining_rows")


def dataset_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset with the number of rows that refer to it in each table, all counted in one pass over their keys."""
    counted = {
        "distributions": "distribution", "tags": "dataset_tag", "markings": "dataset_security_marking", "policies": "dataset_policy",
        "use_conditions": "permissible_use_condition", "role_assignments": "role_assignment", "access_requests": "data_access_request",
    }
    parts = {name: tables[table] for name, table in counted.items()}
    parts["people"] = tables["role_assignment"].select("dataset_id", "person_id").distinct()
    parts["decisions"] = tables["data_access_request"].filter("decision_log_id IS NOT NULL")
    rows = reduce(DataFrame.unionByName, [df.select("dataset_id", F.lit(name).alias("what")) for name, df in parts.items()])
    order = ("distributions", "tags", "markings", "policies", "use_conditions", "role_assignments", "people", "access_requests", "decisions")
    counts = rows.filter("dataset_id IS NOT NULL").groupBy("dataset_id").agg(*[F.count_if(F.col("what") == name).alias(name) for name in order])
    return tables["dataset"].select("dataset_id", "source_identifier").join(counts, "dataset_id", "left").select("source_identifier", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in order])

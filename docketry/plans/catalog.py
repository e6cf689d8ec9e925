"""The governance catalog: harvested datasets with their agencies, tags,
distributions, policies, security markings, stewards and access requests.

Harvest records arrive as rows with an ``action`` of ``upsert`` or
``withdraw``. An identifier's *live* records are its upserts after its latest
withdrawal (all of them when never withdrawn); identifiers whose latest row is a
withdrawal have no dataset. Every "earliest"/"latest" choice per key is a
``min_by``/``max_by`` aggregate, which combines map-side, so a hot identifier
recurring in a third of all records never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import date_lit
from docketry.operators.joins import bounded_broadcast

UPSERT = "upsert"
WITHDRAW = "withdraw"
DEFAULT_TAG_TYPE = "keyword"
DEFAULT_TAG_SOURCE = "data_gov"
DEFAULT_SCOPE = "enterprise"
GOVERNANCE_ROLE = "governance_role"
SECURITY_MARKING = "security_marking"

DATASET_FIELDS = ("title", "description", "agency_key", "landing_page", "license", "public_access_level")


# ---------------------------------------------------------------- harvest


def latest_withdrawals(harvest: DataFrame) -> DataFrame:
    return (
        harvest.filter(F.col("action") == WITHDRAW)
        .groupBy("source_identifier")
        .agg(F.max("harvested_at").alias("withdrawn_at"))
    )


def live_records(harvest: DataFrame) -> DataFrame:
    """Upsert records after their identifier's latest withdrawal."""
    ups = harvest.filter(F.col("action") == UPSERT)
    w = latest_withdrawals(harvest)
    joined = ups.join(w, "source_identifier", "left")
    return joined.filter(F.col("withdrawn_at").isNull() | (F.col("harvested_at") > F.col("withdrawn_at"))).drop("withdrawn_at")


def agency_upsert(harvest: DataFrame) -> DataFrame:
    """One agency per lower-cased name: first spelling, latest acronym and e-mail."""
    ups = harvest.filter((F.col("action") == UPSERT) & F.col("agency_name").isNotNull())
    return (
        ups.groupBy(F.lower("agency_name").alias("agency_key"))
        .agg(
            F.min_by("agency_name", "harvested_at").alias("name"),
            F.max_by(F.struct("agency_acronym", "agency_email"), "harvested_at").alias("latest"),
        )
        .select("agency_key", "name", F.col("latest.agency_acronym").alias("acronym"), F.col("latest.agency_email").alias("contact_email"))
    )


def dataset_upsert(harvest: DataFrame) -> DataFrame:
    """One dataset per identifier with live records.

    Listed fields come from the latest live record; ``is_sensitive`` (NULL as
    false) and ``source_modified`` are kept from the earliest.
    """
    live = live_records(harvest).withColumn("agency_key", F.lower("agency_name"))
    return (
        live.groupBy("source_identifier")
        .agg(
            F.max_by(F.struct(*DATASET_FIELDS), "harvested_at").alias("latest"),
            F.min_by(
                F.struct(F.coalesce("is_sensitive", F.lit(False)).alias("is_sensitive"), "source_modified"), "harvested_at"
            ).alias("first"),
        )
        .select(
            "source_identifier",
            *[F.col(f"latest.{c}").alias(c) for c in DATASET_FIELDS],
            F.col("first.is_sensitive").alias("is_sensitive"),
            F.col("first.source_modified").cast("timestamp_ntz").alias("source_modified"),
        )
    )


def tag_elements(records: DataFrame) -> DataFrame:
    t = records.select("source_identifier", "harvested_at", F.explode("tags").alias("t")).filter(F.col("t.name").isNotNull())
    return t.select(
        "source_identifier",
        "harvested_at",
        F.col("t.name").alias("name"),
        F.lower("t.name").alias("tag_key"),
        F.coalesce("t.tag_type", F.lit(DEFAULT_TAG_TYPE)).alias("tag_type"),
        F.coalesce("t.tag_source", F.lit(DEFAULT_TAG_SOURCE)).alias("tag_source"),
    )


def tag_insert_ignore(harvest: DataFrame) -> DataFrame:
    """One tag per (lower name, type): the spelling of the earliest upsert record."""
    ups = harvest.filter(F.col("action") == UPSERT)
    return tag_elements(ups).groupBy("tag_key", "tag_type").agg(F.min_by("name", "harvested_at").alias("name"))


def dataset_tag_links(harvest: DataFrame) -> DataFrame:
    """Distinct (dataset, tag key, tag type, tag source) over the tags of live records."""
    return tag_elements(live_records(harvest)).select("source_identifier", "tag_key", "tag_type", "tag_source").distinct()


def distribution_insert_if_absent(harvest: DataFrame) -> DataFrame:
    """Distributions added in harvest order unless an earlier record of the dataset
    already added the same non-NULL download URL; same-time records add all theirs."""
    live = live_records(harvest)
    d = live.select("source_identifier", "harvested_at", F.explode("distributions").alias("d")).select(
        "source_identifier", "harvested_at", "d.*"
    )
    first = (
        d.filter(F.col("download_url").isNotNull())
        .groupBy("source_identifier", "download_url")
        .agg(F.min("harvested_at").alias("first_at"))
    )
    kept = d.join(first, ["source_identifier", "download_url"], "left").filter(
        F.col("download_url").isNull() | (F.col("harvested_at") == F.col("first_at"))
    )
    return kept.select("source_identifier", "title", "download_url", "media_type", "format", "size_bytes", "temporal_start", "temporal_end")


# ---------------------------------------------------------------- seeds


def policy_seed_load(register: DataFrame) -> DataFrame:
    """One policy per lower-cased name: the byte-smallest spelling with all its fields."""
    fields = ("policy_name", "policy_type", "authority", "summary", "effective_date", "review_cycle_days", "clauses", "uses")
    best = register.groupBy(F.lower("policy_name").alias("policy_key")).agg(
        F.min_by(F.struct(*fields), "policy_name").alias("p")
    )
    return best.select(
        "policy_key",
        *[F.col(f"p.{c}").alias(c) for c in fields],
        F.when(F.col("p.clauses").isNull(), F.lit(0)).otherwise(F.size("p.clauses")).cast("int").alias("clause_count"),
    )


def seed_terms_load(seed: DataFrame) -> DataFrame:
    """One term per (kind, lower name): the byte-smallest spelling with its fields."""
    best = seed.groupBy("term_kind", F.lower("name").alias("term_key")).agg(
        F.min_by(F.struct("name", "description", "level"), "name").alias("t")
    )
    return best.select("term_kind", "term_key", "t.name", "t.description", "t.level")


def seeded_names(seed: DataFrame, kind: str) -> DataFrame:
    return seed_terms_load(seed).filter(F.col("term_kind") == kind).select("name", "description", "level")


def named_links(live: DataFrame, array_col: str, name_field: str, names: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    """One link per dataset and name in the records' lists, of those ``names`` holds exactly; the earliest record's details."""
    e = live.select("source_identifier", "harvested_at", F.explode(array_col).alias("e")).select(
        "source_identifier", "harvested_at", F.col(f"e.{name_field}").alias(name_field), *[F.col(f"e.{c}").alias(c) for c in extra]
    )
    allowed = bounded_broadcast(names.select(F.col(names.columns[0]).alias(name_field)).distinct())
    matched = e.join(allowed, name_field, "left_semi")
    return (
        matched.groupBy("source_identifier", name_field)
        .agg(F.min_by(F.struct(*extra), "harvested_at").alias("x"))
        .select("source_identifier", name_field, *[F.col(f"x.{c}").alias(c) for c in extra])
    )


def dataset_policy_links(harvest: DataFrame, register: DataFrame) -> DataFrame:
    """Links from live records to seeded policies named exactly; earliest record's details."""
    names = policy_seed_load(register).select("policy_name")
    return named_links(live_records(harvest), "policies", "policy_name", names, ("applied_by", "justification"))


def dataset_marking_links(harvest: DataFrame, seed: DataFrame) -> DataFrame:
    """Links from live records to seeded security markings named exactly."""
    names = seeded_names(seed, SECURITY_MARKING).select("name")
    return named_links(live_records(harvest), "markings", "marking_name", names, ("assigned_by", "rationale"))


# ---------------------------------------------------------------- stewards


def person_merge(roster: DataFrame) -> DataFrame:
    """People after applying the roster in submission order: matched by lower-cased
    e-mail (name and organisation from the last row, e-mail spelling from the first);
    a NULL e-mail never matches, so each such row is its own person."""
    keyed = (
        roster.filter(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("email_key"))
        .agg(
            F.min_by("email", "submitted_at").alias("email"),
            F.max_by(F.struct("full_name", "organization"), "submitted_at").alias("last"),
        )
        .select("email_key", "email", "last.full_name", "last.organization")
    )
    loose = roster.filter(F.col("email").isNull()).select(
        F.lit(None).cast("string").alias("email_key"), F.col("email"), "full_name", "organization"
    )
    return keyed.unionByName(loose)


def resolve_role_keys(roster: DataFrame, seed: DataFrame, harvest: DataFrame) -> DataFrame:
    """Roster rows whose role, person and (optional) dataset resolve to catalog rows."""
    roles = bounded_broadcast(seeded_names(seed, GOVERNANCE_ROLE).select(F.col("name").alias("role_name")))
    datasets = dataset_upsert(harvest).select(F.col("source_identifier").alias("dataset_source_identifier"), F.lit(True).alias("_ds"))
    r = roster.filter(F.col("email").isNotNull()).join(roles, "role_name", "left_semi")
    r = r.join(datasets, "dataset_source_identifier", "left").filter(
        F.col("dataset_source_identifier").isNull() | F.col("_ds").isNotNull()
    )
    return r.select(
        "role_name",
        F.lower("email").alias("email_key"),
        F.col("dataset_source_identifier").alias("source_identifier"),
        "scope",
        "start_date",
        "end_date",
        "assigned_by",
    )


def apply_defaults(rows: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Fill NULL (omitted) columns with their defaults; other values unchanged."""
    return rows.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})


def assignment_defaults(as_of) -> dict[str, Column]:
    return {"scope": F.lit(DEFAULT_SCOPE), "start_date": date_lit(as_of)}


def role_assignments(roster: DataFrame, seed: DataFrame, harvest: DataFrame, as_of) -> DataFrame:
    """Each assignment with its role, person and optional dataset title; no date filter."""
    rows = apply_defaults(resolve_role_keys(roster, seed, harvest), assignment_defaults(as_of))
    roles = bounded_broadcast(
        seeded_names(seed, GOVERNANCE_ROLE).select(
            F.col("name").alias("role_name"), F.col("description").alias("role_description"), F.col("level").alias("role_level")
        )
    )
    people = person_merge(roster).filter(F.col("email_key").isNotNull())
    titles = dataset_upsert(harvest).select("source_identifier", F.col("title").alias("dataset_title"))
    j = rows.join(roles, "role_name").join(people, "email_key").join(titles, "source_identifier", "left")
    return j.select(
        "role_name", "role_description", "role_level", "scope", "start_date", "end_date", "assigned_by",
        "full_name", "email", "organization", "source_identifier", "dataset_title",
    )


# ---------------------------------------------------------------- views


def access_request_view(requests: DataFrame, harvest: DataFrame) -> DataFrame:
    """Requests for existing datasets with the dataset title and decision (NULL when undecided)."""
    titles = dataset_upsert(harvest).select(F.col("source_identifier").alias("dataset_source_identifier"), F.col("title").alias("dataset_title"))
    j = requests.join(titles, "dataset_source_identifier")
    return j.select(
        "request_ref",
        F.col("dataset_source_identifier").alias("source_identifier"),
        "dataset_title",
        "requested_by",
        F.col("requested_on").cast("timestamp_ntz").alias("requested_on"),
        "purpose",
        "status",
        F.col("decision.decision_type").alias("decision_type"),
        F.col("decision.decision_text").alias("decision_text"),
        F.col("decision.decided_by").alias("decided_by"),
        F.col("decision.decided_on").cast("timestamp_ntz").alias("decided_on"),
    )


CONDITION_FIELDS = ("source_identifier", "condition_type", "condition_value", "condition_text", "enforced_by")


def permissible_uses(register: DataFrame, harvest: DataFrame) -> DataFrame:
    """One use per (policy, lower use case) with the byte-smallest spelling and the
    sorted conditions of every use sharing the key; NULL when it has none."""
    return uses_with_conditions(register, dataset_upsert(harvest))


def uses_with_conditions(register: DataFrame, datasets: DataFrame) -> DataFrame:
    """The permissible uses, with the conditions that name no dataset or one of ``datasets``."""
    kept = policy_seed_load(register)
    uses = kept.select("policy_name", F.explode("uses").alias("u")).withColumn("use_key", F.lower("u.use_case"))
    one = uses.groupBy("policy_name", "use_key").agg(
        F.min_by(F.struct("u.use_case", "u.description", "u.requires_approval", "u.approval_authority"), "u.use_case").alias("w")
    )
    datasets = datasets.select(F.col("source_identifier").alias("ds"), F.lit(True).alias("_ok"))
    conds = uses.select("policy_name", "use_key", F.explode("u.conditions").alias("c")).select(
        "policy_name",
        "use_key",
        F.col("c.dataset_source_identifier").alias("source_identifier"),
        F.col("c.condition_type").alias("condition_type"),
        F.col("c.condition_value").alias("condition_value"),
        F.col("c.condition_text").alias("condition_text"),
        F.col("c.enforced_by").alias("enforced_by"),
    )
    conds = conds.join(datasets, conds["source_identifier"] == datasets["ds"], "left").filter(
        F.col("source_identifier").isNull() | F.col("_ok").isNotNull()
    )
    gathered = conds.groupBy("policy_name", "use_key").agg(
        F.sort_array(F.collect_list(F.struct(*CONDITION_FIELDS))).alias("conditions")
    )
    return one.join(gathered, ["policy_name", "use_key"], "left").select(
        "policy_name",
        F.col("w.use_case").alias("use_case"),
        F.col("w.description").alias("description"),
        F.coalesce("w.requires_approval", F.lit(False)).alias("requires_approval"),
        F.col("w.approval_authority").alias("approval_authority"),
        "conditions",
    )


def _name_list(links: DataFrame, name_col: str, out: str) -> DataFrame:
    """Per dataset, the byte-sorted distinct names; datasets without links are absent (so NULL after a left join)."""
    return (
        links.select("source_identifier", F.col(name_col).alias("n"))
        .distinct()
        .groupBy("source_identifier")
        .agg(F.sort_array(F.collect_list("n")).alias(out))
    )


def dataset_catalog(harvest: DataFrame, register: DataFrame, seed: DataFrame) -> DataFrame:
    """One row per dataset with agency and sorted tag, marking and policy lists.

    Each list is aggregated per dataset before the joins, so tags x markings x
    policies are never multiplied per dataset.
    """
    ds = dataset_upsert(harvest)
    agencies = agency_upsert(harvest).select("agency_key", F.col("name").alias("agency_name"), F.col("acronym").alias("agency_acronym"))
    tag_names = dataset_tag_links(harvest).join(tag_insert_ignore(harvest), ["tag_key", "tag_type"])
    tags = _name_list(tag_names, "name", "tags")
    markings = _name_list(dataset_marking_links(harvest, seed), "marking_name", "security_markings")
    policies = _name_list(dataset_policy_links(harvest, register), "policy_name", "policies")
    j = ds.join(agencies, "agency_key", "left").join(tags, "source_identifier", "left")
    j = j.join(markings, "source_identifier", "left").join(policies, "source_identifier", "left")
    return j.select(
        "source_identifier", "title", "description", "agency_name", "agency_acronym", "landing_page", "license",
        "public_access_level", "is_sensitive", "source_modified", "tags", "security_markings", "policies",
    )


# ---------------------------------------------------------------- withdrawal and cascade


def withdrawn_datasets(harvest: DataFrame) -> DataFrame:
    """Identifiers whose latest row is a withdrawal preceded by an upsert."""
    per_id = harvest.groupBy("source_identifier").agg(
        F.max_by("action", F.struct("harvested_at", (F.col("action") == WITHDRAW).alias("w"))).alias("last_action"),
        F.max(F.when(F.col("action") == WITHDRAW, F.col("harvested_at"))).alias("last_withdraw"),
        F.min(F.when(F.col("action") == UPSERT, F.col("harvested_at"))).alias("first_upsert"),
    )
    return per_id.filter(
        (F.col("last_action") == WITHDRAW) & F.col("first_upsert").isNotNull() & (F.col("first_upsert") < F.col("last_withdraw"))
    ).select("source_identifier")


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` references the deleted parent key; ``cascade`` deletes the child row,
    otherwise the reference is set to NULL."""

    child: str
    column: str
    cascade: bool = True


# Tables that refer to a dataset by its identifier, and what a delete does to them.
DATASET_REFERENCES = (
    ForeignKey("dataset_tag", "source_identifier"),
    ForeignKey("distribution", "source_identifier"),
    ForeignKey("dataset_policy", "source_identifier"),
    ForeignKey("dataset_security_marking", "source_identifier"),
    ForeignKey("permissible_use_condition", "source_identifier"),
    ForeignKey("role_assignment", "source_identifier"),
    ForeignKey("data_access_request", "source_identifier"),
    ForeignKey("decision_log", "source_identifier", cascade=False),
)


def cascade_delete(tables: dict[str, DataFrame], parent: str, key: str, deleted: DataFrame, refs=DATASET_REFERENCES) -> dict[str, DataFrame]:
    """Tables after deleting ``deleted`` keys from ``parent`` and following each reference.

    Cascading references drop the child rows (an anti join); set-null references
    keep the row with a NULL reference. NULL references are never touched.
    """
    gone = deleted.select(F.col(key).alias("_gone")).distinct()
    out = dict(tables)
    out[parent] = tables[parent].join(gone, tables[parent][key] == gone["_gone"], "left_anti")
    for fk in refs:
        if fk.child not in tables:
            continue
        child = tables[fk.child]
        if fk.cascade:
            out[fk.child] = child.join(gone, child[fk.column] == gone["_gone"], "left_anti")
        else:
            marked = child.join(gone.withColumn("_hit", F.lit(True)), child[fk.column] == gone["_gone"], "left")
            out[fk.child] = marked.withColumn(fk.column, F.when(F.col("_hit").isNull(), F.col(fk.column))).drop("_gone", "_hit")
    return out


def catalog_before_withdrawal(harvest: DataFrame, register: DataFrame, seed: DataFrame, roster: DataFrame, requests: DataFrame, as_of) -> dict[str, DataFrame]:
    """Catalog tables holding every dataset ever upserted, as before any withdrawal."""
    ever = harvest.filter(F.col("action") == UPSERT)
    tables = {
        "dataset": ever.select("source_identifier").distinct(),
        "dataset_tag": dataset_tag_links(ever),
        "distribution": distribution_insert_if_absent(ever),
        "dataset_policy": dataset_policy_links(ever, register),
        "dataset_security_marking": dataset_marking_links(ever, seed),
        "role_assignment": apply_defaults(resolve_role_keys(roster, seed, ever), assignment_defaults(as_of)),
        "data_access_request": requests.select("request_ref", F.col("dataset_source_identifier").alias("source_identifier")),
        "decision_log": requests.filter(F.col("decision").isNotNull()).select(
            "request_ref", F.col("dataset_source_identifier").alias("source_identifier"), "decision.*"
        ),
    }
    conds = policy_seed_load(register).select(F.explode("uses").alias("u")).select(F.explode("u.conditions").alias("c"))
    tables["permissible_use_condition"] = conds.select(F.col("c.dataset_source_identifier").alias("source_identifier"), "c.condition_text")
    return tables

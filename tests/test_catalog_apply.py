"""The stored catalog: whole batches, repeated batches, withdrawals, stopped runs and deletes over several levels."""

from collections import Counter
from graphlib import CycleError

import pytest
from pyspark.sql import functions as F

from docketry.operators.cascade import Reference, delete_cascade
from docketry.plans import catalog_apply, catalog_jobs
from docketry.sources.tables import read_table
from docketry.sources.versions import VersionedTables
from docketry.sources.workspace import new_run_dir

DAY_1, DAY_2 = "2025-01-01 00:00:00", "2025-01-02 00:00:00"


@pytest.fixture(scope="module")
def batch(spark, sf001):
    return catalog_apply.Batch(*(read_table(spark, sf001, t) for t in ("catalog_harvest", "policy_register", "seed_terms", "steward_roster", "access_requests")))


@pytest.fixture(scope="module")
def applied(spark, batch):
    store = VersionedTables(new_run_dir(spark, "catalog-test"))
    return store, catalog_apply.apply_batch(spark, store, batch, DAY_1)


def rows(df, *leave_out):
    return Counter(map(str, df.select(sorted(set(df.columns) - set(leave_out))).collect()))


def test_contents_equal_the_separate_queries(spark, sf001, applied):
    ids = [r.source_identifier for r in catalog_jobs.dataset_upsert(spark, sf001).select("source_identifier").collect()]
    per = lambda df: Counter(r[0] for r in df.collect())
    roles = catalog_jobs.role_assignments(spark, sf001)
    requests = catalog_jobs.access_request_view(spark, sf001)
    want = {
        "distributions": per(catalog_jobs.distribution_insert_if_absent(spark, sf001).select("source_identifier")),
        "tags": per(catalog_jobs.dataset_tag_links(spark, sf001).select("source_identifier")),
        "markings": per(catalog_jobs.dataset_marking_links(spark, sf001).select("source_identifier")),
        "policies": per(catalog_jobs.dataset_policy_links(spark, sf001).select("source_identifier")),
        "use_conditions": per(catalog_jobs.permissible_uses(spark, sf001).select(F.explode("conditions").alias("c")).select("c.source_identifier")),
        "role_assignments": per(roles.select("source_identifier")),
        "people": per(roles.select("source_identifier", F.lower("email")).distinct()),
        "access_requests": per(requests.select("source_identifier")),
        "decisions": per(requests.filter("decision_type IS NOT NULL").select("source_identifier")),
    }
    got = {r.source_identifier: r.asDict() for r in catalog_apply.dataset_contents(applied[1]).collect()}
    assert sorted(got) == sorted(ids)
    assert all(got[i][name] == counts[i] for i in ids for name, counts in want.items())
    assert all(any(r[name] for r in got.values()) for name in want if name != "use_conditions")


def test_every_reference_has_a_parent_and_every_key_is_unique(applied):
    tables = applied[1]
    assert set(tables) == set(catalog_apply.KEYS)
    for table, key in catalog_apply.KEYS.items():
        assert tables[table].select(key).distinct().count() == tables[table].count(), table
    for r in catalog_apply.REFERENCES:
        children = tables[r.child].filter(F.col(r.column).isNotNull())
        parents = tables[r.parent].select(F.col(catalog_apply.KEYS[r.parent]).alias(r.column))
        assert children.join(parents, r.column, "left_anti").isEmpty(), r


def test_a_batch_applied_again_only_touches_times(spark, batch, applied):
    store, first = applied
    again = catalog_apply.apply_batch(spark, store, batch, DAY_2)
    for table in first:
        assert rows(again[table], "updated_at") == rows(first[table], "updated_at"), table


def test_a_stopped_run_leaves_the_catalog_as_it_was(spark, applied):
    store, _ = applied
    before = {name: rows(df) for name, df in store.read_all(spark).items()}
    change = store.begin(spark)
    change.write("dataset", store.read_all(spark)["dataset"].limit(0))
    assert {name: rows(df) for name, df in store.read_all(spark).items()} == before
    change.commit()
    assert store.read_all(spark)["dataset"].isEmpty() and rows(store.read_all(spark)["tag"]) == before["tag"]


def test_a_later_withdrawal_removes_the_dataset_and_its_dependents(spark, batch):
    store = VersionedTables(new_run_dir(spark, "catalog-test"))
    first = catalog_apply.apply_batch(spark, store, batch, DAY_1)
    busiest = catalog_apply.dataset_contents(first).orderBy(F.col("decisions").desc(), F.col("tags").desc()).first()
    assert busiest.decisions
    gone = catalog_apply.dataset_id("source_identifier")
    later = batch.harvest.filter(F.col("source_identifier") == busiest.source_identifier).limit(1).withColumns(
        {"action": F.lit("withdraw"), "harvested_at": F.lit("2030-01-01").cast("timestamp").cast(batch.harvest.schema["harvested_at"].dataType)}
    )
    nothing = (df.limit(0) for df in (batch.register, batch.seed, batch.roster, batch.requests))
    second = catalog_apply.apply_batch(spark, store, catalog_apply.Batch(later, *nothing), DAY_2)
    key = later.select(gone).first()[0]
    for table, df in second.items():
        if "dataset_id" in df.columns:
            assert df.filter(F.col("dataset_id") == key).isEmpty(), table
    assert second["dataset"].count() == first["dataset"].count() - 1
    assert second["decision_log"].count() == first["decision_log"].count()
    assert rows(second["policy"]) == rows(first["policy"]) and rows(second["tag"]) == rows(first["tag"])


def test_policies_go_with_everything_beneath_them(spark, sf001):
    counts = {r.table_name: (r.deleted_rows, r.deleted_rows + r.remaining_rows) for r in catalog_jobs.policy_delete_cascade(spark, sf001).collect()}
    policies = catalog_jobs.policy_seed_load(spark, sf001).collect()
    private = {p.policy_name for p in policies if p.policy_type == "privacy"}
    links = [r.policy_name for r in catalog_jobs.dataset_policy_links(spark, sf001).collect()]
    uses = catalog_jobs.permissible_uses(spark, sf001).collect()
    want = {
        "policy": [(p.policy_name, 1) for p in policies], "policy_clause": [(p.policy_name, p.clause_count) for p in policies], "dataset_policy": [(name, 1) for name in links],
        "permissible_use": [(u.policy_name, 1) for u in uses], "permissible_use_condition": [(u.policy_name, len(u.conditions or [])) for u in uses],
    }
    assert private and counts == {table: (sum(n for name, n in found if name in private), sum(n for _, n in found)) for table, found in want.items()}


def test_deletes_follow_levels_and_clear_circles(spark):
    tables = {
        "a": spark.createDataFrame([("a1", None), ("a2", "c2"), ("a3", "c1")], "a string, last string"),
        "b": spark.createDataFrame([("b1", "a1"), ("b2", "a2"), ("b3", None)], "b string, of string"),
        "c": spark.createDataFrame([("c1", "b1", "a3"), ("c2", "b2", "a2"), ("c3", None, "a1"), ("c4", None, None)], "c string, of string, also string"),
    }
    keys = {name: name for name in tables}
    references = [Reference("c", "of", "b"), Reference("b", "of", "a"), Reference("c", "also", "a"), Reference("a", "last", "c", cascade=False)]
    left = delete_cascade(tables, keys, references, "a", spark.createDataFrame([("a1",), ("a1",), ("none",)], "a string"))
    assert {name: sorted(map(tuple, df.collect())) for name, df in left.items()} == {"a": [("a2", "c2"), ("a3", None)], "b": [("b2", "a2"), ("b3", None)], "c": [("c2", "b2", "a2"), ("c4", None, None)]}
    again = delete_cascade(left, keys, references, "a", spark.createDataFrame([("a1",)], "a string"))
    assert all(rows(again[name]) == rows(left[name]) for name in left)
    with pytest.raises(CycleError):
        delete_cascade(tables, keys, [*references[:3], Reference("a", "last", "c")], "a", left["a"])

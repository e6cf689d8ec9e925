"""Observability jobs over a folder of raw tables: sampling, profiling,
classification, metadata sync, lineage and usage, and the daily run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.operators import profile
from docketry.operators.graph import UPSTREAM, transitive_closure
from docketry.operators.numeric_profile import profile_integers
from docketry.plans import catalog, curation, governance
from docketry.plans.court_jobs import BATCH_AS_OF, run_batch
from docketry.plans.loading import LEDGER_TABLE, SOURCE_TABLE
from docketry.sources.store import TableStore
from docketry.sources.tables import read_table
from docketry.sources.workspace import new_run_dir

LOG_END = "2025-01-01 00:00:00"
CURATED_SCHEMA = "curated"
# Tables without repeated rows: each source row has an id of its own, and the lookup's key is checked as it is loaded.
DISTINCT_TABLES = (SOURCE_TABLE, curation.LOOKUP_TABLE)


def _curated(spark: SparkSession, data_dir: str):
    b = run_batch(spark, data_dir, store_source=False)
    out = curation.rebuild(spark, b.load.source, b.lookup, b.store)
    tables = {
        SOURCE_TABLE: b.load.source,
        curation.LOOKUP_TABLE: b.lookup,
        curation.FINAL_CASES: out.final_cases,
        curation.FINAL_DEFENDANTS: out.final_defendants,
        curation.FINAL_PLAINTIFFS: out.final_plaintiffs,
    }
    return b, out, tables


def sample_percent(spark, data_dir):
    """The profiler's 80 percent sample of final cases."""
    _, out, _ = _curated(spark, data_dir)
    return profile.sample_percent(out.final_cases, governance.profile_percent(curation.FINAL_CASES))


def sample_rows(spark, data_dir):
    """Fifty example rows of each curated table, as JSON."""
    _, _, tables = _curated(spark, data_dir)
    return profile.sample_rows(tables, governance.SAMPLE_ROWS_PER_TABLE)


def profile_columns(spark, data_dir):
    """Full profile of the catalog's dataset table."""
    return profile.profile_columns(catalog.dataset_upsert(read_table(spark, data_dir, "catalog_harvest")))


def profile_sampled_cases(spark, data_dir):
    """Final cases profiled on the scheduled profiler's sample."""
    _, out, _ = _curated(spark, data_dir)
    return profile.profile_sampled(out.final_cases, governance.profile_percent(curation.FINAL_CASES))


def _classify(tables) -> DataFrame:
    parts = [profile.classify_columns(df, name, governance.profile_percent(name), distinct=name in DISTINCT_TABLES) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def classify_columns(spark, data_dir):
    """Sensitive-column tags of every curated table."""
    _, _, tables = _curated(spark, data_dir)
    return _classify(tables)


def _observed(spark, b, out, tables):
    base = governance.observed_columns(spark, CURATED_SCHEMA, {**tables, LEDGER_TABLE: b.load.ledger}, "table")
    views = governance.observed_columns(spark, CURATED_SCHEMA, out.stages, "view")
    return base.unionByName(views)


def catalog_sync(spark, data_dir):
    """Metadata inventory of the curated store's tables and views."""
    b, out, tables = _curated(spark, data_dir)
    inv = governance.catalog_sync(spark, None, _observed(spark, b, out, tables), BATCH_AS_OF)
    b.store.overwrite(inv, "metadata_inventory")
    return b.store.read(spark, "metadata_inventory")


def metadata_resync(spark, data_dir):
    """Sync the tables known from lineage, then those of the curated schema that were queried on the log's last day.

    The stored inventory of the first sync is what the second one starts from.
    """
    lineage, log = read_table(spark, data_dir, "dataset_lineage"), read_table(spark, data_dir, "query_log")
    store = TableStore(new_run_dir(spark, "table-inventory"))
    declared = lineage.select(F.explode(F.array("upstream", "downstream")).alias("table_name"))
    store.overwrite(governance.sync_table_names(None, declared, F.lit(1)), "sync_1")
    day = log.filter(F.to_date("ts") == F.date_sub(F.lit(LOG_END).cast("date"), 1))
    queried = day.select(F.explode(F.concat(F.coalesce("reads", F.array().cast("array<string>")), F.array("writes"))).alias("table_name"))
    store.overwrite(governance.sync_table_names(store.read(spark, "sync_1"), queried, F.lit(2), CURATED_SCHEMA), "sync_2")
    return store.read(spark, "sync_2").select("table_name", "is_present", F.col("first_seen").alias("first_sync"), F.col("last_seen").alias("last_sync"))


def lineage_edges(spark, data_dir):
    return governance.lineage_edges(read_table(spark, data_dir, "query_log"), read_table(spark, data_dir, "dataset_lineage"), LOG_END)


def lineage_closure(spark, data_dir):
    """Everything downstream of every table in the declared lineage graph."""
    return transitive_closure(read_table(spark, data_dir, "dataset_lineage"))


def upstream_closure(spark, data_dir):
    """Everything upstream of every table in the declared lineage graph."""
    return transitive_closure(read_table(spark, data_dir, "dataset_lineage"), direction=UPSTREAM)


def change_impact(spark, data_dir):
    """Tables, users and queries that a change to each table would affect."""
    return governance.change_impact(read_table(spark, data_dir, "dataset_lineage"), read_table(spark, data_dir, "query_log"))


def profile_numeric_columns(spark, data_dir):
    """Exact profile of the numeric columns of the catalog, the load ledger and the query log."""
    columns = {
        "distribution": (catalog.distribution_insert_if_absent(read_table(spark, data_dir, "catalog_harvest")), ["size_bytes"]),
        "policy": (catalog.policy_seed_load(read_table(spark, data_dir, "policy_register")), ["review_cycle_days"]),
        "load_ledger": (run_batch(spark, data_dir, with_lookup=False, store_source=False).load.ledger, ["file_size_bytes", "rows_loaded"]),
        "query_log": (governance.log_entries(read_table(spark, data_dir, "query_log").select("query_id", "duration_ms")), ["duration_ms"]),
    }
    parts = [df.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for table, (df, names) in columns.items() for c in names]
    return profile_integers(reduce(DataFrame.unionByName, parts))


def table_usage(spark, data_dir):
    entries = governance.window_entries(read_table(spark, data_dir, "query_log"), LOG_END, governance.USAGE_DAYS, governance.USAGE_LIMIT)
    return governance.table_usage(entries)


def daily_governance_ingestion(spark, data_dir):
    """The daily run over the curated schema: metadata sync, profiling, lineage and
    classification, in that order. Each step writes its output to the run's store,
    one table at a time so every plan stays small; returns one row per step with
    its order and output row count. A table is sampled once, for profiling and
    classification alike."""
    b, out, tables = _curated(spark, data_dir)
    inv = governance.catalog_sync(spark, None, _observed(spark, b, out, tables), BATCH_AS_OF)
    b.store.overwrite(inv, "daily_metadata_sync")
    for name, df in tables.items():
        b.store.overwrite(profile.sample_percent(df, governance.profile_percent(name), profile.DEFAULT_SEED, name in DISTINCT_TABLES), f"sample_{name}")
        p = profile.profile_sampled(b.store.read(spark, f"sample_{name}"), 100).select(F.lit(name).alias("table_name"), "*")
        b.store.append(p, "daily_profiling")
    edges = governance.lineage_edges(read_table(spark, data_dir, "query_log"), read_table(spark, data_dir, "dataset_lineage"), LOG_END)
    b.store.overwrite(edges, "daily_lineage")
    for name in tables:
        b.store.append(profile.classify_columns(b.store.read(spark, f"sample_{name}"), name, 100), "daily_classification")
    steps = ("metadata_sync", "profiling", "lineage", "classification")
    parts = [
        b.store.read(spark, f"daily_{name}").agg(F.count(F.lit(1)).alias("output_rows")).select(
            F.lit(i).alias("step_order"), F.lit(name).alias("step"), "output_rows"
        )
        for i, name in enumerate(steps, start=1)
    ]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res

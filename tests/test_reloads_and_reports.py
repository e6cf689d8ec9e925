"""Reloaded files that lost their rows, strict JSON, and reports on files and durations."""

import os

import pytest
from pyspark.sql import functions as F

from docketry.functions.json import strict_json
from docketry.plans import catalog_jobs, court_jobs
from docketry.sources.store import TableStore
from docketry.sources.tables import read_table
from docketry.sources.workspace import new_run_dir


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_an_emptied_partition_has_no_rows_and_can_be_filled_again(spark):
    store = TableStore(new_run_dir(spark, "partitions"))
    assert store.try_read(spark, "t") is None
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "load_id long, name string")
    nothing = rows.select("load_id").limit(0)
    store.replace_partitions(rows, "t", nothing)
    store.replace_partitions(rows.limit(0), "t", rows.filter("load_id = 1").select("load_id"))
    assert [tuple(r) for r in store.read(spark, "t").select("load_id", "name").collect()] == [(2, "b")]
    store.replace_partitions(rows.filter("load_id = 1"), "t", nothing)
    assert store.read(spark, "t").count() == 2


def test_text_after_the_first_json_value_is_invalid(spark):
    # made-up party texts
    texts = {'{"Name":"A"}': True, ' [1, 2] ': True, "null": True, '{"Name":"A"},{"Name":"B"}]': False, "1,2] junk": False, "1] junk": False, "1,0": False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strict_json(F.col("t")).isNotNull().alias("valid"))
    assert {r.t: r.valid for r in rows.collect()} == texts


def test_durations_do_not_depend_on_the_session_zone(spark):
    ledger = spark.sql(
        """SELECT 'f' AS file_name, 1 AS rows_loaded, 'completed' AS load_status, '' AS error_message,
                  TIMESTAMP_NTZ '2024-03-10 01:00:00' AS load_started_at, TIMESTAMP_NTZ '2024-03-10 04:00:00.9' AS load_completed_at"""
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks change in between
    try:
        assert court_jobs._status_report(ledger).first().duration_seconds == 10800
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_repeated_lookup_keys_are_listed_though_the_lookup_cannot_load(spark, data_root):
    found = catalog_jobs.check_unique_keys(spark, os.path.join(data_root, "odd"))
    assert "case_types" in {value for row in found.collect() for value in row}


def test_each_partition_is_one_file_however_many_tasks_hold_its_rows(spark):
    store = TableStore(new_run_dir(spark, "gathered"))
    rows = spark.range(400, numPartitions=8).select((F.col("id") % 5).alias("load_id"), F.col("id").alias("value"))
    store.replace_partitions(rows, "t", rows.select("load_id").limit(0))
    table = store.read(spark, "t")
    assert len(table.inputFiles()) == 5 and table.count() == 400

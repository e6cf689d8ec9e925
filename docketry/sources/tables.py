"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the court curation job.
COURT_TABLES = ("court_records", "landed_files", "load_ledger", "case_type_lookup")
# Raw inputs of the governance catalog and the observability jobs.
CATALOG_TABLES = (
    "catalog_harvest",
    "policy_register",
    "seed_terms",
    "steward_roster",
    "access_requests",
    "query_log",
    "dataset_lineage",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))

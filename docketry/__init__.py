"""docketry: court-record curation and governance-catalog jobs on Apache Spark.

The package turns landed court export records into curated case and party
tables, keeps a per-file load ledger, maintains a governance catalog of
harvested datasets with their policies, markings and stewards, and reports on
data quality, column profiles, sensitive columns, lineage and table usage.

Layout:
  functions/  column expressions (sentinel NULLs, lenient dates, strict JSON, ids)
  sources/    table readers, the court CSV reader and the shared work folder
  operators/  reusable DataFrame -> DataFrame operators (routing, merges, checks,
              profiling, graph closure, reports)
  plans/      the court curation, loading, incremental, catalog and governance
              jobs composed from the operators
  streaming/  Structured Streaming jobs over landing folders and the query log
"""

__version__ = "0.1.0"

"""Reference SQL (DuckDB dialect) stating what the catalog and query-log jobs return.

Each constant is a complete query over the raw tables and is used to test the
Spark job of the same name.
"""

from __future__ import annotations

_LIVE = """
live AS (
  SELECT h.* FROM catalog_harvest h
  LEFT JOIN (SELECT source_identifier, max(harvested_at) AS w FROM catalog_harvest WHERE action = 'withdraw' GROUP BY 1) x
    USING (source_identifier)
  WHERE h.action = 'upsert' AND (x.w IS NULL OR h.harvested_at > x.w)
)
"""

SEED_TERMS_LOAD_SQL = """
SELECT term_kind, lower(name) AS term_key, arg_min(name, name) AS name,
       arg_min(description, name) AS description, arg_min(level, name) AS level
FROM seed_terms GROUP BY term_kind, lower(name)
"""

POLICY_SEED_LOAD_SQL = """
SELECT lower(policy_name) AS policy_key, min(policy_name) AS policy_name,
       arg_min(policy_type, policy_name) AS policy_type, arg_min(authority, policy_name) AS authority,
       arg_min(effective_date, policy_name) AS effective_date, arg_min(review_cycle_days, policy_name) AS review_cycle_days,
       CAST(coalesce(arg_min(len(clauses), policy_name), 0) AS INTEGER) AS clause_count
FROM policy_register GROUP BY lower(policy_name)
"""

DATASET_TAG_LINKS_SQL = f"""
WITH {_LIVE.strip()}
SELECT DISTINCT source_identifier, lower(t.name) AS tag_key, coalesce(t.tag_type, 'keyword') AS tag_type,
       coalesce(t.tag_source, 'data_gov') AS tag_source
FROM (SELECT source_identifier, unnest(tags) AS t FROM live) WHERE t.name IS NOT NULL
"""

TAG_INSERT_IGNORE_SQL = """
SELECT lower(t.name) AS tag_key, coalesce(t.tag_type, 'keyword') AS tag_type, arg_min(t.name, harvested_at) AS name
FROM (SELECT harvested_at, unnest(tags) AS t FROM catalog_harvest WHERE action = 'upsert')
WHERE t.name IS NOT NULL GROUP BY 1, 2
"""

CHECK_COLUMN_RULES_SQL = """
SELECT 'ledger_status_allowed' AS rule_name,
       (SELECT count(*) FROM load_ledger WHERE load_status NOT IN ('started', 'completed', 'failed')) AS violations
UNION ALL SELECT 'harvest_title_not_null', (SELECT count(*) FROM catalog_harvest WHERE title IS NULL)
UNION ALL SELECT 'harvest_identifier_not_null', (SELECT count(*) FROM catalog_harvest WHERE source_identifier IS NULL)
UNION ALL SELECT 'policy_type_not_null', (SELECT count(*) FROM policy_register WHERE policy_type IS NULL)
UNION ALL SELECT 'roster_full_name_not_null', (SELECT count(*) FROM steward_roster WHERE full_name IS NULL)
UNION ALL SELECT 'request_requested_by_not_null', (SELECT count(*) FROM access_requests WHERE requested_by IS NULL)
UNION ALL SELECT 'request_dataset_not_null', (SELECT count(*) FROM access_requests WHERE dataset_source_identifier IS NULL)
"""

ACCESS_REQUEST_VIEW_SQL = f"""
WITH {_LIVE.strip()},
ds AS (SELECT source_identifier, arg_max(title, harvested_at) AS title FROM live GROUP BY 1)
SELECT r.request_ref, r.dataset_source_identifier AS source_identifier, ds.title AS dataset_title, r.requested_by,
       r.requested_on, r.purpose, r.status, r.decision.decision_type AS decision_type,
       r.decision.decision_text AS decision_text, r.decision.decided_by AS decided_by, r.decision.decided_on AS decided_on
FROM access_requests r JOIN ds ON r.dataset_source_identifier = ds.source_identifier
"""

_ENTRIES = """
entries AS (
  SELECT * FROM (SELECT DISTINCT ON (query_id) * FROM query_log
                 WHERE ts > TIMESTAMP '{end}' - INTERVAL {days} DAY AND ts <= TIMESTAMP '{end}')
  ORDER BY ts DESC, query_id DESC LIMIT {limit}
)
"""

TABLE_USAGE_SQL = f"""
WITH {_ENTRIES.format(end="2025-01-01 00:00:00", days=7, limit=1000).strip()}
SELECT t AS table_name, count(*) AS query_count, count(DISTINCT user_id) AS user_count
FROM (SELECT DISTINCT query_id, user_id, unnest(reads) AS t FROM entries) WHERE t IS NOT NULL GROUP BY t
"""

LINEAGE_EDGES_SQL = f"""
WITH {_ENTRIES.format(end="2025-01-01 00:00:00", days=30, limit=1000).strip()},
declared AS (SELECT upstream, downstream, min(lineage_type) AS lineage_type FROM dataset_lineage GROUP BY 1, 2),
seen AS (
  SELECT DISTINCT u AS upstream, writes AS downstream
  FROM (SELECT unnest(reads) AS u, writes FROM entries WHERE writes IS NOT NULL) WHERE u IS NOT NULL
)
SELECT upstream, downstream, lineage_type, 'declared' AS origin FROM declared
UNION ALL
SELECT s.upstream, s.downstream, 'query', 'query' FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.upstream = s.upstream AND d.downstream = s.downstream)
"""

LINEAGE_CLOSURE_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT upstream AS a, downstream AS b FROM dataset_lineage),
n AS (SELECT count(*) AS k FROM (SELECT a FROM edges UNION SELECT b FROM edges)),
walk(root, node, hops) AS (
  SELECT a, b, 1 FROM edges
  UNION
  SELECT w.root, e.b, w.hops + 1 FROM walk w JOIN edges e ON w.node = e.a WHERE w.hops < (SELECT k FROM n)
)
SELECT root, node, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY root, node
"""

# The table inventory after a sync of all declared tables and one of the curated tables queried on the last day.
METADATA_RESYNC_SQL = """
WITH first_sync AS (
  SELECT upstream AS table_name FROM dataset_lineage UNION SELECT downstream FROM dataset_lineage
), second_sync AS (
  SELECT DISTINCT name AS table_name
  FROM (SELECT unnest(list_append(coalesce(reads, []), writes)) AS name FROM query_log WHERE CAST(ts AS DATE) = DATE '2024-12-31')
  WHERE name LIKE 'curated.%'
)
SELECT coalesce(a.table_name, b.table_name) AS table_name,
       b.table_name IS NOT NULL OR coalesce(a.table_name, b.table_name) NOT LIKE 'curated.%' AS is_present,
       CASE WHEN a.table_name IS NULL THEN 2 ELSE 1 END AS first_sync,
       CASE WHEN b.table_name IS NULL THEN 1 ELSE 2 END AS last_sync
FROM first_sync a FULL JOIN second_sync b ON a.table_name = b.table_name
WHERE coalesce(a.table_name, b.table_name) IS NOT NULL
"""

# Who would notice a change to a table: readers of the table and of all that depends on it.
CHANGE_IMPACT_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT upstream, downstream FROM dataset_lineage WHERE upstream IS NOT NULL AND downstream IS NOT NULL
),
below AS (
  SELECT upstream AS root, downstream AS node FROM edges
  UNION
  SELECT b.root, e.downstream FROM below b JOIN edges e ON e.upstream = b.node
),
tables AS (
  SELECT upstream AS t FROM dataset_lineage WHERE upstream IS NOT NULL UNION SELECT downstream FROM dataset_lineage WHERE downstream IS NOT NULL
),
reach AS (SELECT root, node FROM below WHERE root <> node UNION SELECT t, t FROM tables),
reads AS (SELECT DISTINCT unnest(reads) AS t, user_id, query_id FROM query_log)
SELECT r.root AS table_name, count(DISTINCT r.node) - 1 AS dependent_tables,
       count(DISTINCT q.user_id) FILTER (WHERE q.t = r.root) AS direct_users,
       count(DISTINCT q.user_id) AS affected_users, count(DISTINCT q.query_id) AS affected_queries
FROM reach r LEFT JOIN reads q ON q.t = r.node GROUP BY r.root
"""

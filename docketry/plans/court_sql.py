"""Reference SQL (DuckDB dialect) stating what the court curation queries return.

Each constant is a complete query over the raw tables ``court_records``,
``landed_files``, ``load_ledger`` and ``case_type_lookup`` and is used to test
the Spark job of the same name. Shared steps are written once below.
"""

from __future__ import annotations

from docketry.plans.court_rules import CSV_FIELDS, KNOWN_CATEGORIES

_KNOWN = ", ".join(f"'{c}'" for c in KNOWN_CATEGORIES)
_KNOWN_CASE = " ".join(f"WHEN '{c}' THEN '{v}'" for c, v in KNOWN_CATEGORIES.items())
_NA_TO_NULL = ", ".join(f"nullif(r.{c}, 'NA') AS {c}" for c in CSV_FIELDS)
_DATE = r"'^\s*(\d{4})\D(\d{1,2})\D(\d{1,2})(\D|$)'"


def _lenient_date(col: str) -> str:
    y, m, d = (f"CAST(regexp_extract({col}, {_DATE}, {i}) AS INTEGER)" for i in (1, 2, 3))
    return (
        f"CASE WHEN regexp_matches({col}, {_DATE}) AND {m} BETWEEN 1 AND 12 AND {y} >= 1 "
        f"AND {d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END"
    )


# Accepted export files, the loaded source rows and the cleaned lookup.
_BASE = f"""
export AS (SELECT * FROM landed_files WHERE file_name LIKE 'Maryland Data from%.csv'),
stats AS (
  SELECT e.file_name, e.file_path, e.size_bytes, e.modified_at, e.content_md5,
         count(r.file_name) AS total_records,
         count(*) FILTER (WHERE r.field_count <> 29) AS bad_records
  FROM export e LEFT JOIN court_records r USING (file_name)
  GROUP BY ALL
),
src AS (
  SELECT r.file_name, {_NA_TO_NULL}
  FROM court_records r JOIN stats s USING (file_name) WHERE s.bad_records = 0
),
lk AS (
  SELECT nullif(case_type, 'NA') AS case_type, nullif(subtype, 'NA') AS subtype
  FROM case_type_lookup WHERE case_count IS DISTINCT FROM 'case_count'
),
labelled AS (
  SELECT s.*, l.subtype, CAST(s.id AS BIGINT) AS row_id FROM src s LEFT JOIN lk l ON s.case_type = l.case_type
),
routed AS (
  SELECT *,
    CASE
      WHEN subtype IN ({_KNOWN}) AND cjis IS NULL AND (court_system IS NULL OR NOT (
           upper(court_system) LIKE '%CRIMINAL%' OR upper(court_system) LIKE '%FAMILY%'
           OR upper(court_system) LIKE '%TRAFFIC%' OR upper(court_system) LIKE '%PROBATE%')) THEN 'A'
      WHEN (subtype IS NULL OR subtype NOT IN ({_KNOWN})) AND court_system LIKE '%CIVIL%' THEN 'B1'
      WHEN (subtype IS NULL OR subtype NOT IN ({_KNOWN})) AND court_system NOT LIKE '%CIVIL%'
           AND upper(court_system) LIKE '%CIVIL%' THEN 'B2'
    END AS branch,
    CASE subtype {_KNOWN_CASE} WHEN 'X' THEN 'OTHER CIVIL' ELSE 'NO INFORMATION' END AS category
  FROM labelled
),
case_rows AS (
  SELECT branch, row_id, case_number, caption, name, dob AS birth_date, party_type AS role, court, case_type,
         {_lenient_date('filing_date')} AS file_date, status AS case_status, court_system,
         created_at AS create_date, updated_at AS update_date, location AS court_location, versions, category
  FROM routed WHERE branch IS NOT NULL
),
final_cases AS (
  SELECT row_id, case_number, caption, name, birth_date, role, court, case_type, file_date, case_status,
         court_system, create_date, update_date, court_location, versions, category
  FROM (SELECT DISTINCT * FROM case_rows)
)
"""


def _with(body: str, ctes: str = "") -> str:
    """A query over the shared steps, with optional further steps (``name AS (...)``, comma-separated)."""
    more = f",\n{ctes.strip()}" if ctes else ""
    return f"WITH {_BASE.strip()}{more}\n{body.strip()}\n"


LOAD_REJECTS_SQL = _with("SELECT file_name, bad_records, total_records FROM stats WHERE bad_records > 0")

FILE_NAME_METADATA_SQL = r"""
SELECT file_name,
  CASE WHEN file_name IS NULL THEN NULL
       WHEN regexp_matches(file_name, '^.*_([A-Za-z\s]+County[A-Za-z\s]+Court)\.csv$')
       THEN regexp_extract(file_name, '^.*_([A-Za-z\s]+County[A-Za-z\s]+Court)\.csv$', 1)
       ELSE 'Unknown Court' END AS court_name
FROM landed_files
"""

FILE_DEDUP_SQL = """
SELECT l.file_name, l.content_md5, g.copies, g.canonical_file, l.file_name <> g.canonical_file AS is_duplicate
FROM landed_files l JOIN (
  SELECT content_md5, count(*) AS copies, arg_min(file_name, file_path) AS canonical_file
  FROM landed_files GROUP BY content_md5
) g USING (content_md5)
"""

CASE_TYPES_LOAD_SQL = """
SELECT CAST(nullif(case_count, 'NA') AS INTEGER) AS case_count,
       nullif(case_type, 'NA') AS case_type, nullif(subtype, 'NA') AS subtype, nullif(notes, 'NA') AS notes,
       nullif(col5, 'NA') AS col5, nullif(col6, 'NA') AS col6,
       nullif(regexp_replace(col7, '\\r$', ''), 'NA') AS col7,
       TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM case_type_lookup WHERE case_count IS DISTINCT FROM 'case_count'
"""

FINAL_CASES_SQL = _with("SELECT * FROM final_cases")

PROJECT_CASES_SQL = _with(
    """
SELECT DISTINCT row_id, case_number, caption, name, birth_date, role, court, case_type, file_date, case_status,
       court_system, create_date, update_date, court_location, versions, category
FROM case_rows WHERE branch = 'A'
"""
)

CATEGORY_COUNTS_SQL = _with("SELECT category, count(*) AS case_count FROM final_cases GROUP BY category")

CATEGORY_SHARE_SQL = _with(
    """
SELECT category, case_count,
       CAST(round(CAST(100 AS DECIMAL(38, 0)) * case_count / sum(case_count) OVER (), 2) AS DOUBLE) AS percentage
FROM (SELECT category, count(*) AS case_count FROM final_cases WHERE category IS NOT NULL GROUP BY category)
"""
)

FILING_DATE_RANGE_SQL = _with(
    "SELECT min(file_date) AS earliest_case, max(file_date) AS latest_case, count(*) AS total_cases FROM final_cases"
)

TOP_COURTS_SQL = _with(
    "SELECT court, count(*) AS case_count FROM final_cases GROUP BY court ORDER BY case_count DESC, court NULLS FIRST LIMIT 10"
)

TOP_COURT_SYSTEMS_SQL = _with(
    """
SELECT court_system, count(*) AS case_count FROM final_cases WHERE court_system IS NOT NULL
GROUP BY court_system ORDER BY case_count DESC, court_system LIMIT 10
"""
)

CHECK_DUPLICATES_SQL = _with(
    """
SELECT count(*) AS total_rows, count(DISTINCT row_id) AS distinct_row_ids,
       count(*) - count(DISTINCT row_id) AS duplicate_count,
       CASE WHEN count(*) - count(DISTINCT row_id) = 0 THEN 'pass' ELSE 'warn' END AS status
FROM final_cases
"""
)

STAGE_FUNNEL_SQL = _with(
    """
SELECT 'source_data' AS step, (SELECT count(*) FROM src) AS row_count
UNION ALL SELECT 'label_cases', (SELECT count(*) FROM labelled)
UNION ALL SELECT 'limit_by_subtype', (SELECT count(*) FROM labelled WHERE subtype IN ({known}))
UNION ALL SELECT 'drop_extras', (SELECT count(*) FROM routed WHERE branch = 'A')
UNION ALL SELECT 'final_cases', (SELECT count(*) FROM final_cases)
""".replace("{known}", _KNOWN)
)

LOAD_LEDGER_UPDATE_SQL = _with(
    ctes="""
ledger_batch AS (
  SELECT *, CASE WHEN bad_records > 0 THEN 'failed' ELSE 'completed' END AS status FROM stats
),
new_ids AS (
  SELECT b.file_name,
         (SELECT coalesce(max(load_id), 0) FROM load_ledger) + row_number() OVER (ORDER BY b.modified_at, b.file_name) AS new_id
  FROM ledger_batch b WHERE b.file_name NOT IN (SELECT file_name FROM load_ledger)
)
""",
    body="""
SELECT coalesce(p.load_id, n.new_id) AS load_id, coalesce(p.file_name, b.file_name) AS file_name,
       CASE WHEN p.load_id IS NOT NULL THEN p.file_path ELSE b.file_path END AS file_path,
       CASE WHEN p.load_id IS NOT NULL THEN p.file_size_bytes ELSE b.size_bytes END AS file_size_bytes,
       CASE WHEN b.file_name IS NOT NULL THEN CAST(CASE WHEN b.bad_records > 0 THEN 0 ELSE b.total_records END AS INTEGER)
            ELSE p.rows_loaded END AS rows_loaded,
       CASE WHEN b.file_name IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE p.load_started_at END AS load_started_at,
       CASE WHEN b.file_name IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE p.load_completed_at END AS load_completed_at,
       CASE WHEN b.file_name IS NOT NULL THEN b.status ELSE p.load_status END AS load_status,
       CASE WHEN b.file_name IS NOT NULL THEN
         CASE WHEN b.bad_records > 0 THEN printf('rejected: %d of %d records do not have %d fields', b.bad_records, b.total_records, 29) END
            ELSE p.error_message END AS error_message,
       CASE WHEN b.file_name IS NOT NULL THEN
         CASE WHEN regexp_matches(b.file_name, '^.*_([A-Za-z\\s]+County[A-Za-z\\s]+Court)\\.csv$')
              THEN regexp_extract(b.file_name, '^.*_([A-Za-z\\s]+County[A-Za-z\\s]+Court)\\.csv$', 1) ELSE 'Unknown Court' END
            ELSE p.court_name END AS court_name
FROM load_ledger p FULL JOIN ledger_batch b ON p.file_name = b.file_name
LEFT JOIN new_ids n ON n.file_name = b.file_name
"""
)

# Periods of equal status per case: one status for each update time, then the times at which it changes.
CASE_STATUS_HISTORY_SQL = _with(
    r"""
SELECT row_id, valid_from, lead(valid_from) OVER (PARTITION BY row_id ORDER BY valid_from) AS valid_to, status
FROM (
  SELECT * FROM (
    SELECT CAST(id AS BIGINT) AS row_id, try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS valid_from, max(status) AS status
    FROM src WHERE regexp_full_match(updated_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') GROUP BY ALL HAVING valid_from IS NOT NULL
  )
  WINDOW w AS (PARTITION BY row_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
)
"""
)

# Every month between the first and last filing of a court and category, with the count twelve months earlier.
MONTHLY_FILINGS_SQL = f"""
WITH filed AS (
  SELECT court, category, CAST(date_trunc('month', file_date) AS DATE) AS month, count(DISTINCT row_id) AS n
  FROM ({FINAL_CASES_SQL}) WHERE row_id IS NOT NULL AND file_date IS NOT NULL GROUP BY ALL
),
months AS (
  SELECT court, category, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM filed GROUP BY court, category
)
SELECT m.court, m.category, m.month, coalesce(f.n, 0) AS case_count, coalesce(p.n, 0) AS year_before
FROM months m
LEFT JOIN filed f ON f.court IS NOT DISTINCT FROM m.court AND f.category IS NOT DISTINCT FROM m.category AND f.month = m.month
LEFT JOIN filed p ON p.court IS NOT DISTINCT FROM m.court AND p.category IS NOT DISTINCT FROM m.category AND p.month = m.month - INTERVAL 1 YEAR
"""

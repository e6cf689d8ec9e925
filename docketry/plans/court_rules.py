"""The court export's fixed vocabulary: field order, subtype codes, categories,
excluded court systems, party JSON keys and the export file-name pattern.

These values must equal the curation rules of the court data they describe.
"""

from __future__ import annotations

# The 29 text fields of a court export CSV record, in file order.
CSV_FIELDS = (
    "row_num", "id", "case_number", "caption", "name", "dob", "party_type", "court",
    "court_id", "case_type", "filing_date", "status", "court_system", "checksum", "misc",
    "last_scrape", "not_found_at", "created_at", "updated_at", "tracking_number",
    "case_type_code", "location", "defendant", "plaintiff", "error", "versions", "parser",
    "cjis", "sentence_length",
)
EXPECTED_FIELD_COUNT = len(CSV_FIELDS)

# Landed files whose names match this glob are court exports (case-sensitive).
EXPORT_FILE_GLOB = "Maryland Data from*.csv"

# Sentinels turned into NULL: the views null only NA, the incremental procedures NA and ''.
VIEW_SENTINELS = ("NA",)
PROCEDURE_SENTINELS = ("NA", "")
# Columns the incremental procedures never null.
PROCEDURE_NULL_EXEMPT = ("id", "created_at", "updated_at", "error")

# Known debt and eviction subtype codes and their case categories.
KNOWN_CATEGORIES = {
    "D": "DEBT",
    "E": "EVICTION",
    "PD": "POSSIBLE DEBT",
    "PE": "POSSIBLE EVICTION",
    "PE, PD": "UNDETERMINED",
    "PD, PE": "UNDETERMINED",
}
KNOWN_CODES = tuple(KNOWN_CATEGORIES)
OTHER_CIVIL_CODE = "X"
OTHER_CIVIL = "OTHER CIVIL"
NO_INFORMATION = "NO INFORMATION"
UNKNOWN = "UNKNOWN"

# Branch A drops court systems containing any of these words in any letter case.
EXCLUDED_SYSTEM_KEYWORDS = ("CRIMINAL", "FAMILY", "TRAFFIC", "PROBATE")
# Branch B keeps civil court systems.
CIVIL_KEYWORD = "CIVIL"

# Case table columns and the source field each comes from (file_date is parsed separately).
CASE_COLUMNS = (
    ("row_id", "id"),
    ("case_number", "case_number"),
    ("caption", "caption"),
    ("name", "name"),
    ("birth_date", "dob"),
    ("role", "party_type"),
    ("court", "court"),
    ("case_type", "case_type"),
    ("file_date", "filing_date"),
    ("case_status", "status"),
    ("court_system", "court_system"),
    ("create_date", "created_at"),
    ("update_date", "updated_at"),
    ("court_location", "location"),
    ("versions", "versions"),
    ("category", "category"),
)
CASE_COLUMN_NAMES = tuple(name for name, _ in CASE_COLUMNS)
FILING_DATE_LAYOUT = "YYYY-MM-DD"

# Party table columns and the JSON key each is read from. address_ln2 comes from
# "Amount", as in every copy of the court export mapping.
PARTY_TEXT_KEYS = (
    ("name", "Name"),
    ("city", "City"),
    ("state", "State"),
    ("zip", "Zip Code"),
    ("address", "Address"),
    ("address_ln1", "Address1"),
    ("address_ln2", "Amount"),
    ("party_num", "Party No."),
    ("role", "Party Type"),
    ("org_name", "Business or Organization Name"),
)
PARTY_DATE_KEYS = (("removal_date", "Removal Date", "MM/DD/YYYY"),)
PARTY_COLUMN_NAMES = ("row_id",) + tuple(c for c, _ in PARTY_TEXT_KEYS) + tuple(c for c, _, _ in PARTY_DATE_KEYS)

# Load ledger statuses.
STATUS_STARTED = "started"
STATUS_COMPLETED = "completed"
STATUS_FAILED = "failed"
LEDGER_STATUSES = (STATUS_STARTED, STATUS_COMPLETED, STATUS_FAILED)

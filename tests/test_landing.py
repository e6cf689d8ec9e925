import hashlib

import pytest

from docketry.plans.court_rules import CSV_FIELDS
from docketry.streaming.file_ingest import ingest_arrived_files


@pytest.fixture
def folder(tmp_path):
    """Made-up files: two equal ones, one that differs in its last byte, one with equal blocks swapped, and one without a byte, which Spark doesn't list."""
    first, second = b"a" * 1000, b"b" * 1000
    files = {"one.csv": first + second + b"1", "copy of one+.csv": first + second + b"1", "other.csv": first + second + b"2", "swapped.csv": second + first + b"1"}
    (tmp_path / "none.csv").touch()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    return tmp_path, files


def test_ingested_records_are_stored_compactly(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # a made-up record
    (landing / "Maryland Data from A County Court.csv").write_text(",".join(CSV_FIELDS) + "\n1,10" + "," * 27 + "\n")
    records = ingest_arrived_files(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "state"))
    assert records.count() == 1 and all(f.endswith(".zstd.parquet") for f in records.inputFiles())

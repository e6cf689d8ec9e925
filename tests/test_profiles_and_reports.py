"""Exact profiles, usage sets, inventory syncs and filing reports against plain versions, on made-up rows."""

import datetime
import random
import statistics

import pytest

from docketry.operators.numeric_profile import profile_integers
from docketry.plans import case_reports
from docketry.sources.tables import read_table


def test_profiles_equal_plain_statistics(spark):
    draw = random.Random(3)
    columns = {
        "few": [5, None, 7], "one": [9], "even": [1, 2, 3, 10], "none": [None, None], "equal": [4] * 501, "wide": [-(2**62), 2**62, 0, 1, None],
        "many": [draw.choice([draw.randrange(-50, 50), draw.randrange(10**12)]) for _ in range(5001)], "skewed": [0] * 3000 + list(range(1, 3001)),
    }
    rows = [("t", name, v) for name, values in columns.items() for v in values]
    got = {r.column_name: tuple(r[2:]) for r in profile_integers(spark.createDataFrame(rows, "table_name string, column_name string, value long")).collect()}
    assert got.keys() == columns.keys()
    for name, values in columns.items():
        known = [v for v in values if v is not None]
        assert got[name][:3] == (len(values), len(values) - len(known), len(set(known)))
        want = (min(known), max(known), statistics.fmean(known), statistics.pstdev(known), statistics.median(known)) if known else (None,) * 5
        assert got[name][3:] == (pytest.approx(want) if known else want), name


def test_plaintiffs_are_one_whatever_case_and_blanks(spark):
    day = lambda k: datetime.date(2024, 1, k)
    cases = spark.createDataFrame(
        [(1, "E", "x", day(3)), (1, "E", "x", day(3)), (1, "D", None, None), (2, "E", "y", day(1)), (None, "E", "x", day(1)), (3, None, "x", None)],
        "row_id long, category string, court string, file_date date",
    )
    names = [(1, " Acme\tLLC \n"), (1, "ACME\tllc"), (2, "acme\tllc"), (2, "Acme LLC"), (1, " NA"), (1, ""), (1, None), (None, "x"), (3, "Ünal"), (3, "ÜNAL\r\n")]
    found = case_reports.plaintiff_filings(cases, spark.createDataFrame(names, "row_id long, name string"))
    assert {tuple(r) for r in found.collect()} == {
        ("acme\tllc", "E", 2, 2, day(1), day(3)), ("acme\tllc", "D", 1, 0, None, None), ("acme llc", "E", 1, 1, day(1), day(1)), ("ünal", None, 1, 1, None, None),
    }

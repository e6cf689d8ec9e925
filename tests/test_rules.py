"""Golden rows and properties for the column rules and operators, on small made-up rows."""

import datetime

from pyspark.sql import functions as F

from docketry.functions.dates import lenient_date
from docketry.functions.json import allow_duplicate_keys, json_kind, strict_json
from docketry.functions.text import court_from_file_name
from docketry.operators.graph import transitive_closure
from docketry.operators.merge import first_per_key, insert_ignore, upsert
from docketry.operators.nested import explode_json, unpack_fields
from docketry.plans import curation
from docketry.plans.court_rules import PARTY_DATE_KEYS, PARTY_TEXT_KEYS


def test_lenient_dates(spark):
    cases = [
        ("2020-01-05", datetime.date(2020, 1, 5)),
        ("2020/1/5", datetime.date(2020, 1, 5)),
        ("  2020-01-05 10:00:00", datetime.date(2020, 1, 5)),
        ("2020-02-30", None),
        ("2020-13-01", None),
        ("20200105", None),
        ("2020-01", None),
        ("", None),
        ("NA", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, want date")
    got = df.select("want", lenient_date(F.col("t")).alias("got")).collect()
    assert all(r.want == r.got for r in got), got
    us = spark.createDataFrame([("06/22/2020",), ("13/45/2020",), ("NA",)], "t string")
    assert [r[0] for r in us.select(lenient_date(F.col("t"), "MM/DD/YYYY")).collect()] == [datetime.date(2020, 6, 22), None, None]


def test_strict_json_kinds(spark):
    allow_duplicate_keys(spark)
    cases = [
        ('{"a":"1"}', "object"),
        (' [1, 2] ', "array"),
        ('"s"', "string"),
        ("12.5", "number"),
        ("true", "boolean"),
        ("null", "null"),
        ('{"a":"1","a":"2"}', "object"),
        ('{"a":1} trailing', None),
        ('{"a":1}]', None),
        ("{'a':1}", None),
        ('{"a":', None),
        ("", None),
        ("NA", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, want string")
    got = df.select("t", "want", json_kind(strict_json(F.col("t"))).alias("got")).collect()
    assert all(r.want == r.got for r in got), [tuple(r) for r in got if r.want != r.got]


def test_party_unpacking(spark):
    allow_duplicate_keys(spark)
    # made-up party JSON for the test
    rows = [
        (1, '[{"Name":"A","Amount":"5","Removal Date":"06/22/2020"}, null, 3, {"Name":"B","Name":"C"}]'),
        (2, '{"City":"X","Zip Code":"1"}'),
        (3, "[]"),
        (4, "NA"),
        (5, '{"Name":"trunc'),
    ]
    df = spark.createDataFrame(rows, "row_id long, defendant string")
    out = unpack_fields(explode_json(df, "defendant"), "element", PARTY_TEXT_KEYS, PARTY_DATE_KEYS)
    got = sorted((r.row_id, r.position, r.name, r.address_ln2, r.city, r.zip, r.removal_date) for r in out.collect())
    assert got == [
        (1, 0, "A", "5", None, None, datetime.date(2020, 6, 22)),
        (1, 1, None, None, None, None, None),
        (1, 2, None, None, None, None, None),
        (1, 3, "C", None, None, None, None),
        (2, 0, None, None, "X", "1", None),
    ]


def test_court_from_file_name(spark):
    names = [
        ("x_20220928_Allegany County Circuit Court.csv", "Allegany County Circuit Court"),
        ("a_b_Harrow County District Court.csv", "Harrow County District Court"),
        ("x_St. Mary's County Court.csv", "Unknown Court"),
        ("x_Baltimore City Court.csv", "Unknown Court"),
        ("no underscore County Court.csv", "Unknown Court"),
        (None, None),
    ]
    df = spark.createDataFrame(names, "f string, want string")
    got = df.select("want", court_from_file_name(F.col("f")).alias("got")).collect()
    assert all(r.want == r.got for r in got), got


def test_routes_partition_labelled_rows(spark):
    rows = [
        ("1", "D", "DISTRICT COURT CIVIL", None),
        ("2", "D", "CRIMINAL", None),
        ("3", "D", None, None),
        ("4", "D", "CIVIL", ""),
        ("5", "X", "CIVIL TRAFFIC", "J1"),
        ("6", None, "Civil Case Tracking", None),
        ("7", "d", " civil system ", None),
        ("8", "PD,PE", "FAMILY", None),
        ("9", None, None, None),
    ]
    df = spark.createDataFrame(rows, "id string, subtype string, court_system string, cjis string").withColumn("row_id", F.col("id").cast("long"))
    known = {r.id for r in curation.route_known(df).collect()}
    other = {r.id for r in curation.route_other(df).collect()}
    assert known | other == {r[0] for r in rows} and not known & other
    routed = {r.id: r.branch for r in curation.routed(df).collect()}
    assert routed == {"1": "A", "2": None, "3": "A", "4": None, "5": "B1", "6": "B2", "7": "B2", "8": None, "9": None}
    b1 = {r.id for r in curation.branch_b1(df).collect()}
    b2 = {r.id for r in curation.branch_b2(df).collect()}
    assert not b1 & b2


def test_category_mappings(spark):
    df = spark.createDataFrame([(s,) for s in ["D", "E", "PD", "PE", "PE, PD", "PD, PE", "X", "Z", None]], "s string")
    s = F.col("s")
    got = [tuple(r) for r in df.select(curation.category_view(s), curation.category_strict(s), curation.category_broad(s)).collect()]
    assert got == [
        ("DEBT", "DEBT", "DEBT"),
        ("EVICTION", "EVICTION", "EVICTION"),
        ("POSSIBLE DEBT", "POSSIBLE DEBT", "POSSIBLE DEBT"),
        ("POSSIBLE EVICTION", "POSSIBLE EVICTION", "POSSIBLE EVICTION"),
        ("UNDETERMINED", "UNDETERMINED", "UNDETERMINED"),
        ("UNDETERMINED", "UNDETERMINED", "UNDETERMINED"),
        ("OTHER CIVIL", None, "OTHER CIVIL"),
        ("NO INFORMATION", None, "UNKNOWN"),
        ("NO INFORMATION", None, "NO INFORMATION"),
    ]


def test_single_pass_routing_equals_stacked_branches(spark):
    rows = [("1", "D", "CIVIL", None, "T")] * 2 + [("1", "X", "CIVIL", None, "T"), ("2", "Z", "civil", None, "U"), ("3", "E", None, None, "V")]
    cols = "id string, subtype string, court_system string, cjis string, case_type string"
    df = spark.createDataFrame(rows, cols).withColumn("row_id", F.col("id").cast("long"))
    for c in ("case_number", "caption", "name", "dob", "party_type", "court", "filing_date", "status", "created_at", "updated_at", "location", "versions"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    one_pass = sorted((tuple(r) for r in curation.final_cases(df).collect()), key=repr)
    stacked = []
    for part in (curation.branch_a(df), curation.branch_b1(df), curation.branch_b2(df)):
        stacked += [tuple(r) for r in curation.project_cases(part, curation.category_view(F.col("subtype"))).collect()]
    assert one_pass == sorted(stacked, key=repr) and len(one_pass) == 4


def test_insert_ignore_and_upsert_are_idempotent(spark):
    rows = spark.createDataFrame([("A", 1, "x"), ("a", 2, "y"), (None, 3, "z"), (None, 4, "w")], "k string, t int, v string")
    key = [F.lower("k")]
    first = insert_ignore(None, rows, key, F.col("t"))
    assert sorted((tuple(r) for r in first.collect()), key=repr) == sorted([("A", 1, "x"), (None, 3, "z"), (None, 4, "w")], key=repr)
    again = insert_ignore(first, rows, key, F.col("t"))
    assert sorted((r.k or "", r.t) for r in again.collect()) == [("", 3), ("", 4)]
    target = spark.createDataFrame([("a", "old", "keep")], "k string, v string, p string")
    new = spark.createDataFrame([("a", None, "drop"), ("b", "n", "q")], "k string, v string, p string")
    once = upsert(target, new, "k", ["v"])
    twice = upsert(once, new, "k", ["v"])
    want = [("a", None, "keep"), ("b", "n", "q")]
    assert sorted((tuple(r) for r in once.collect()), key=repr) == want == sorted((tuple(r) for r in twice.collect()), key=repr)
    assert first_per_key(rows, key, F.col("t")).count() == 3


def _brute_closure(edges):
    nodes = {x for e in edges for x in e}
    out = {}
    for root in nodes:
        frontier, seen, hops = {root}, {}, 0
        while frontier:
            hops += 1
            nxt = {b for a, b in edges if a in frontier}
            for n in nxt:
                seen.setdefault(n, hops)
            frontier = {n for n in nxt if seen[n] == hops}
        for n, h in seen.items():
            out[(root, n)] = h
    return out


def test_closure_matches_brute_force_on_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("a", "b"), ("e", "b"), ("b", "f"), ("f", "c")]
    df = spark.createDataFrame(edges, "upstream string, downstream string")
    got = {(r.root, r.node): r.hops for r in transitive_closure(df).collect()}
    assert got == _brute_closure(set(edges))
    up = {(r.root, r.node): r.hops for r in transitive_closure(df, direction="upstream").collect()}
    assert up == {(n, r): h for (r, n), h in got.items()}


def test_closure_of_a_long_chain_and_a_large_cycle(spark):
    chain = [(f"c{k:03}", f"c{k + 1:03}") for k in range(75)]
    cycle = [(f"r{k:02}", f"r{(k + 1) % 41:02}") for k in range(41)]
    edges = [*chain, *cycle, ("r05", "r30"), ("c010", "r00"), (None, "c000"), ("c000", None)]
    got = transitive_closure(spark.createDataFrame(edges, "upstream string, downstream string")).collect()
    want = _brute_closure({e for e in edges if None not in e})
    assert {(r.root, r.node): r.hops for r in got} == want and len(got) == len(want)
    assert transitive_closure(spark.createDataFrame([], "upstream string, downstream string")).count() == 0


def test_party_texts_are_parsed_once(spark):
    rows = spark.createDataFrame([('[{"Name": "made up"}]',)], "party string")
    steps = explode_json(rows, "party")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("parse_json" in s.lower() or "parseJson" in s for s in steps if "Generate" in s)

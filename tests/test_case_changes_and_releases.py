"""What exports changed, who files again and again, releases for researchers, withdrawn copies and portal pages. All rows are made up."""

import datetime
import hashlib
import hmac
import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from docketry.plans import case_reports, court_jobs, research, withdrawals
from docketry.plans.court_rules import CSV_FIELDS
from docketry.sources.portal_pages import harvest_records, parse_pages
from docketry.sources.tables import read_table


def test_change_feed_equals_comparing_sets_of_values(spark):
    draw = random.Random(5)
    files = {"b": 1, "a": 1, "c": 2, "d": 0}  # a and b arrived together
    fields = ("status", "court", "updated_at", "last_scrape", "row_num")
    rows = [(draw.choice("abcd"), draw.choice(["1", "2", "3", "4", "5", None]), *[draw.choice([None, "", "x"]) for _ in fields]) for _ in range(60)]
    source = spark.createDataFrame(rows, ["file_name", "id", *fields])
    source = source.select("*", *[F.lit(None).cast("string").alias(f) for f in CSV_FIELDS if f not in source.columns])
    landed = spark.createDataFrame([(f, datetime.datetime(2024, 1, 1 + day)) for f, day in files.items()], "file_name string, modified_at timestamp_ntz")

    held = defaultdict(lambda: [set() for _ in fields[:3]])
    for file, case, *values in rows:
        for known, value in zip(held[file, case], values):
            known.add(value)
    want, last = set(), {}
    for file in sorted(files, key=lambda f: (files[f], f)):
        for case in "12345":
            if (file, case) not in held:
                continue
            now, before = held[file, case], last.get(case)
            last[case] = now
            changed = before and tuple(sorted(f for f, a, b in zip(fields, before, now) if a != b))
            if changed != ():
                want.add((file, int(case), "changed" if before else "new", changed))
    got = case_reports.change_feed(source.union(source), landed).collect()
    assert {(r.file_name, r.row_id, r.change, r.changed_fields and tuple(r.changed_fields)) for r in got} == want
    assert len(got) == len(want) and {r.change for r in got} == {"new", "changed"}


def test_serial_filings_equal_comparing_all_cases_of_a_pair(spark):
    draw = random.Random(8)
    day = lambda k: None if k == 0 else datetime.date(2024, 1, 1) + datetime.timedelta(days=k)
    cases = [(draw.choice([*range(40), None]), draw.choice(["EVICTION", "POSSIBLE EVICTION", "DEBT", None]), day(draw.choice([0, 5, 9, *range(300)]))) for _ in range(70)]
    parties = {w: [(draw.randrange(40), draw.choice([f"{w} A", f" {w} a\t", f"{w} b", f"{w} c", "NA", "", None])) for _ in range(90)] for w in "LT"}
    got = case_reports.serial_filings(
        spark.createDataFrame(cases, "row_id long, category string, file_date date"), *[spark.createDataFrame(parties[w], "row_id long, name string") for w in "LT"],
    ).collect()

    dates = defaultdict(list)
    for case, category, filed in cases:
        if case is not None and category in ("EVICTION", "POSSIBLE EVICTION"):
            dates[case] += [filed] if filed else []
    keys = {w: {(c, n.strip(" \t").lower()) for c, n in parties[w] if n and n != "NA"} for w in "LT"}
    met = defaultdict(set)
    for case, landlord in keys["L"]:
        for other, tenant in keys["T"]:
            if case == other and case in dates:
                met[landlord, tenant].add(case)
    want = set()
    for pair, shared in met.items():
        days = [min(dates[c]) for c in shared if dates[c]]
        if len(shared) > 1:
            want.add((*pair, len(shared), min(days, default=None), max(days, default=None), min((abs((a - b).days) for a, b in combinations(days, 2)), default=None)))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 3


def test_tokens_are_keyed_hashes_and_the_secret_stays_out(spark):
    cases = spark.createDataFrame([(7, "C", "DEBT", datetime.date(2024, 2, 9)), (8, "C", None, None), (None, "C", None, None)], "row_id long, court string, category string, file_date date")
    people = spark.createDataFrame([(7, " Ann LEE", "X", "MD"), (7, "na", "Y", None), (9, "Bo", "Z", "MD")], "row_id long, name string, city string, state string")
    secret = b"a secret made up for this test"
    extract = research.research_extract(cases, people, secret)
    mac = lambda text: hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()
    assert {tuple(r) for r in extract.collect()} == {
        (mac("case:7"), "C", "DEBT", datetime.date(2024, 2, 1), mac("person:ann lee"), "X", "MD"),
        (mac("case:7"), "C", "DEBT", datetime.date(2024, 2, 1), None, "Y", None),
        (mac("case:8"), "C", None, None, None, None, None), (None, "C", None, None, None, None, None),
    }
    plan = extract._jdf.queryExecution().toString().lower()
    assert not any(bytes(b ^ pad for b in secret).hex() in plan for pad in (0, 0x36, 0x5C)) and secret.decode() not in plan


def test_withdrawn_copies_leave_what_loading_without_them_gives(spark, sf001):
    b = court_jobs.run_batch(spark, sf001)
    landed = read_table(spark, sf001, "landed_files")
    loaded = [r.file_name for r in b.load.ledger.filter("load_status = 'completed' AND rows_loaded > 0").join(landed, "file_name", "left_semi").orderBy("file_name").collect()]
    one, two = loaded[:2]
    ledger = b.load.ledger.withColumn("file_hash", F.when(F.col("file_name").isin(one, two), "same").otherwise(F.col("file_name"))).checkpoint()
    b.store.overwrite(ledger, "file_load_metadata")
    listing = landed.withColumn("file_path", F.when(F.col("file_name") == two, "a").otherwise("b"))
    expected = b.load.source.filter(F.col("file_name") != one).count()
    assert [r.original for r in withdrawals.withdraw_copies(spark, b.store, listing).collect()] == [two]
    left = b.store.read(spark, "source_data")
    assert left.count() == expected and left.filter(F.col("file_name") == one).isEmpty()
    assert withdrawals.withdraw_copies(spark, b.store, listing).isEmpty()
    assert b.store.read(spark, "source_data").count() == expected


def test_unsound_pages_are_set_aside_with_the_reason(spark):
    package = '{"title": "T", "state": "deleted", "tags": [], "resources": null, "extras": [{"key": "modified", "value": "2024-01-02T03:04:05.000006"}, {"key": "identifier", "value": "i"}]}'
    page = '{"success": %s, "result": {"results": [' + package + "]}}"
    bodies = [page % "true", page % "false", (page % "true")[:-1], page % "true" + "x", "{}", "", None, '{"success": true}', '{"success": true, "result": {"results": []}}']
    parsed = parse_pages(spark.createDataFrame(list(enumerate(bodies)), "page int, body string"))
    broken, refused = "not valid JSON", "the portal reported no success"
    assert [r.reason for r in parsed.orderBy("page").collect()] == [None, refused, broken, broken, refused, broken, broken, "no list of packages", None]
    (record,) = harvest_records(parsed).collect()
    assert (record.source_identifier, record.action, record.title, record.tags, record.distributions) == ("i", "withdraw", "T", [], None)
    assert record.source_modified == datetime.datetime(2024, 1, 2, 3, 4, 5, 6) and record.harvested_at is None


def test_only_cases_with_differing_records_are_taken_apart(spark):
    source = spark.createDataFrame([("a", "1")], "file_name string, id string").select("*", *[F.lit("x").alias(f) for f in CSV_FIELDS if f != "id"])
    landed = spark.createDataFrame([("a", datetime.datetime(2024, 1, 1))], "file_name string, modified_at timestamp_ntz")
    plan = case_reports.change_feed(source, landed)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Generate"):]

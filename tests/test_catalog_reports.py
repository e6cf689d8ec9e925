"""Catalog reports against a plain recount of the tables that they summarise."""

import datetime

import pytest

from docketry.plans import catalog_jobs


@pytest.fixture(scope="module")
def tables(spark, sf001):
    names = ("dataset_upsert", "dataset_policy_links", "dataset_marking_links", "role_assignments", "access_request_view", "distribution_insert_if_absent")
    return {name: getattr(catalog_jobs, name)(spark, sf001).collect() for name in names}


def test_coverage(spark, sf001, tables):
    day = datetime.date(2025, 1, 1)
    policies, markings = ({r.source_identifier for r in tables[name]} for name in ("dataset_policy_links", "dataset_marking_links"))
    stewards = {r.source_identifier for r in tables["role_assignments"] if r.start_date <= day and (r.end_date is None or r.end_date >= day)}
    agency = {r.source_identifier: r.agency_key for r in tables["dataset_upsert"]}
    want = {}
    for key in set(agency.values()):
        own = [r for r in tables["dataset_upsert"] if r.agency_key == key]
        waiting = [r for r in tables["access_request_view"] if agency[r.source_identifier] == key and (r.status or "").lower() == "pending"]
        want[key] = (
            len(own), sum(r.source_identifier not in policies for r in own), sum(r.source_identifier not in markings for r in own),
            sum(r.source_identifier not in markings and r.is_sensitive for r in own), sum(r.source_identifier not in stewards for r in own),
            len({r.request_ref for r in waiting}), min((r.requested_on for r in waiting), default=None),
        )
    assert {r[0]: tuple(r[1:]) for r in catalog_jobs.governance_coverage(spark, sf001).collect()} == want
    assert None in want and any(counts[5] for counts in want.values())


def test_access_control(spark, sf001, tables):
    datasets = {r.source_identifier: r for r in tables["dataset_upsert"]}

    def names(rows, identifier, name):
        return sorted({r[name] for r in rows if r.source_identifier == identifier}, key=str.encode) or None

    approved = [r for r in tables["access_request_view"] if (r.status or "").lower() == "approved"]
    want = {
        (i, url): (datasets[i].public_access_level, datasets[i].is_sensitive, names(tables["dataset_marking_links"], i, "marking_name"), names(approved, i, "requested_by"))
        for i, url in {(r.source_identifier, r.download_url) for r in tables["distribution_insert_if_absent"] if r.download_url is not None}
    }
    rows = catalog_jobs.access_control_export(spark, sf001).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)
    assert any(r.readers for r in rows) and any(r.markings for r in rows)

"""Saved search pages of an open-data portal, read as harvest records for the catalog.

A page is the JSON text ``{"success": true, "result": {"results": [packages]}}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.json import allow_duplicate_keys, strict_json

PACKAGES = """array<struct<
    title: string, notes: string, metadata_modified: string, state: string, license_title: string,
    organization: struct<title: string>, tags: array<struct<name: string>>, extras: array<struct<key: string, value: string>>,
    resources: array<struct<name: string, url: string, mimetype: string, format: string, size: bigint>>>>"""


def parse_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (with their text in ``body``) with the list of ``packages``, or the ``reason`` why there is none."""
    allow_duplicate_keys(pages.sparkSession)
    parsed = pages.withColumn("json", strict_json(F.col("body")))
    success = F.try_variant_get("json", "$.success", "boolean")
    found = parsed.withColumn("packages", F.when(success, F.try_variant_get("json", "$.result.results", PACKAGES)))
    reason = (
        F.when(F.col("json").isNull(), "not valid JSON")
        .when(~F.coalesce(success, F.lit(False)), "the portal reported no success")
        .when(F.col("packages").isNull(), "no list of packages")
    )
    return found.withColumn("reason", reason).drop("json")


def _extra(key: str) -> Column:
    return F.get(F.filter("p.extras", lambda e: e["key"] == key), F.lit(0))["value"]


def harvest_records(parsed: DataFrame) -> DataFrame:
    """One harvest record for each package of the parsed pages, repeats included. Missing and empty lists stay different."""
    distributions = F.transform("p.resources", lambda r: F.struct(
        r["name"].alias("title"), r["url"].alias("download_url"), r["mimetype"].alias("media_type"), r["format"].alias("format"), r["size"].alias("size_bytes"),
    ))
    return parsed.select(F.explode("packages").alias("p")).select(
        _extra("identifier").alias("source_identifier"),
        F.when(F.col("p.state") == "deleted", "withdraw").otherwise("upsert").alias("action"),
        F.col("p.metadata_modified").cast("timestamp_ntz").alias("harvested_at"),
        "p.title",
        F.col("p.notes").alias("description"),
        F.col("p.organization.title").alias("agency_name"),
        _extra("landingPage").alias("landing_page"),
        F.col("p.license_title").alias("license"),
        _extra("accessLevel").alias("public_access_level"),
        _extra("modified").cast("timestamp_ntz").alias("source_modified"),
        F.col("p.tags.name").alias("tags"),
        distributions.alias("distributions"),
    )

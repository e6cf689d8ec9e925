"""Court-record curation: lookup loading, labelling, routing, cleaning and the
three final tables.

Every source row is labelled with the subtypes of its case type (a type with two
subtypes labels a row twice). Labelled rows take one of three routes:

* A: a known debt or eviction subtype, court system free of criminal, family,
  traffic and probate wording, and no CJIS code;
* B1: any other subtype (or none) with a court system containing ``CIVIL``;
* B2: any other subtype with ``civil`` only in another letter case.

Final cases are A + B1 + B2, each de-duplicated over whole rows within its route;
defendants and plaintiffs come from A and B1 and are never de-duplicated.

The route is computed once as a ``branch`` column, so one scan of the source
feeds all three outputs, and the lookup is broadcast after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.dates import lenient_date, timestamp_ntz_lit
from docketry.functions.ids import strict_bigint
from docketry.functions.json import allow_duplicate_keys
from docketry.functions.text import null_if_in
from docketry.operators.joins import bounded_broadcast
from docketry.operators.nested import explode_json, unpack_fields
from docketry.operators.routing import has_exact, has_other_case, is_in, map_codes, passes_system_exclusion
from docketry.plans.court_rules import (
    CASE_COLUMNS,
    CIVIL_KEYWORD,
    EXCLUDED_SYSTEM_KEYWORDS,
    FILING_DATE_LAYOUT,
    KNOWN_CATEGORIES,
    KNOWN_CODES,
    NO_INFORMATION,
    OTHER_CIVIL,
    OTHER_CIVIL_CODE,
    PARTY_COLUMN_NAMES,
    PARTY_DATE_KEYS,
    PARTY_TEXT_KEYS,
    UNKNOWN,
    VIEW_SENTINELS,
)
from docketry.sources.store import TableStore

LOOKUP_TABLE = "case_types"
LOOKUP_FIELDS = ("case_count", "case_type", "subtype", "notes", "col5", "col6", "col7")

BRANCH_A = "A"
BRANCH_B1 = "B1"
BRANCH_B2 = "B2"


class LookupKeyError(ValueError):
    """The case-type lookup has a NULL or repeated (case_type, subtype) key."""


# ---------------------------------------------------------------- lookup


def clean_lookup(raw: DataFrame, as_of) -> DataFrame:
    """The case-type lookup as loaded: trailing carriage returns removed, repeated
    header lines dropped, ``NA`` as NULL and ``case_count`` typed (a non-integer
    count fails the job)."""
    no_cr = raw.withColumn("col7", F.regexp_replace(F.col("col7"), "\r$", ""))
    body = no_cr.filter(~F.col("case_count").eqNullSafe(F.lit("case_count")))
    cleaned = body.select(*[null_if_in(F.col(c), VIEW_SENTINELS).alias(c) for c in LOOKUP_FIELDS])
    return cleaned.select(
        strict_bigint(F.col("case_count"), "case_count").cast("int").alias("case_count"),
        *LOOKUP_FIELDS[1:],
        timestamp_ntz_lit(as_of).alias("created_at"),
    )


def lookup_key_violations(lookup: DataFrame) -> DataFrame:
    """Keys that break the lookup's primary key: NULL parts or repeated pairs."""
    nulls = lookup.filter(F.col("case_type").isNull() | F.col("subtype").isNull()).select(
        "case_type", "subtype", F.lit(1).cast("bigint").alias("row_count")
    )
    repeats = (
        lookup.filter(F.col("case_type").isNotNull() & F.col("subtype").isNotNull())
        .groupBy("case_type", "subtype")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
    return nulls.unionByName(repeats)


def load_case_types(spark: SparkSession, raw: DataFrame, store: TableStore, as_of) -> DataFrame:
    """Clean, validate and overwrite the lookup table; on a bad key fail and keep the old one."""
    lookup = clean_lookup(raw, as_of).checkpoint()
    bad = lookup_key_violations(lookup).limit(5).collect()
    if bad:
        raise LookupKeyError(f"case-type lookup has NULL or repeated keys, e.g. {[tuple(r) for r in bad]}")
    store.overwrite(lookup, LOOKUP_TABLE)
    return store.read(spark, LOOKUP_TABLE)


# ---------------------------------------------------------------- labelling and routing


def label_cases(source: DataFrame, lookup: DataFrame) -> DataFrame:
    """Source rows left-joined to the lookup on exact ``case_type``, with ``subtype``
    and ``row_id`` (``id`` as bigint; a non-integer id fails the job)."""
    types = bounded_broadcast(lookup.select("case_type", "subtype"))
    return source.join(types, "case_type", "left").withColumn("row_id", strict_bigint(F.col("id"), "id"))


def category_view(subtype: Column) -> Column:
    """Category of the curation views: known codes, X as other civil, else no information."""
    return map_codes(subtype, {**KNOWN_CATEGORIES, OTHER_CIVIL_CODE: OTHER_CIVIL}, NO_INFORMATION, NO_INFORMATION)


def category_strict(subtype: Column) -> Column:
    """Category of the strict procedure: known codes only, NULL otherwise."""
    return map_codes(subtype, KNOWN_CATEGORIES, None, None)


def category_broad(subtype: Column) -> Column:
    """Category of the broad procedure: known codes, X other civil, NULL no information, else unknown."""
    return map_codes(subtype, {**KNOWN_CATEGORIES, OTHER_CIVIL_CODE: OTHER_CIVIL}, NO_INFORMATION, UNKNOWN)


def is_known(subtype: Column) -> Column:
    return is_in(subtype, KNOWN_CODES)


def passes_branch_a(df_court_system: Column, cjis: Column) -> Column:
    return passes_system_exclusion(df_court_system, EXCLUDED_SYSTEM_KEYWORDS, [cjis])


def branch(subtype: Column, court_system: Column, cjis: Column) -> Column:
    """Route of a labelled row: A, B1, B2 or NULL when the row is dropped."""
    known = is_known(subtype)
    return (
        F.when(known & passes_branch_a(court_system, cjis), F.lit(BRANCH_A))
        .when(~known & has_exact(court_system, CIVIL_KEYWORD), F.lit(BRANCH_B1))
        .when(~known & has_other_case(court_system, CIVIL_KEYWORD), F.lit(BRANCH_B2))
    )


def routed(labelled: DataFrame) -> DataFrame:
    """Labelled rows with their ``branch`` (NULL when dropped) and view ``category``."""
    return labelled.withColumns(
        {
            "branch": branch(F.col("subtype"), F.col("court_system"), F.col("cjis")),
            "category": category_view(F.col("subtype")),
        }
    )


def route_known(labelled: DataFrame) -> DataFrame:
    return labelled.filter(is_known(F.col("subtype")))


def route_other(labelled: DataFrame) -> DataFrame:
    return labelled.filter(~is_known(F.col("subtype")))


def branch_a(labelled: DataFrame) -> DataFrame:
    """Known-subtype rows passing the system and CJIS exclusions."""
    return route_known(labelled).filter(passes_branch_a(F.col("court_system"), F.col("cjis")))


def branch_b1(labelled: DataFrame) -> DataFrame:
    return route_other(labelled).filter(has_exact(F.col("court_system"), CIVIL_KEYWORD))


def branch_b2(labelled: DataFrame) -> DataFrame:
    return route_other(labelled).filter(has_other_case(F.col("court_system"), CIVIL_KEYWORD))


# ---------------------------------------------------------------- projections


def parse_filing_date(c: Column) -> Column:
    return lenient_date(c, FILING_DATE_LAYOUT)


def case_projection(category: Column | None = None) -> list[Column]:
    """The 16 case columns from a labelled row carrying ``row_id`` and ``category``."""
    cols = []
    for name, src in CASE_COLUMNS:
        if name == "row_id":
            cols.append(F.col("row_id").cast("bigint").alias(name))
        elif name == "file_date":
            cols.append(parse_filing_date(F.col(src)).alias(name))
        elif name == "category":
            cols.append((category if category is not None else F.col("category")).alias(name))
        else:
            cols.append(F.col(src).alias(name))
    return cols


def project_cases(rows: DataFrame, category: Column | None = None) -> DataFrame:
    """Project to the 16 case columns and remove whole-row repeats."""
    return rows.select(*case_projection(category)).distinct()


def final_cases(labelled: DataFrame) -> DataFrame:
    """Routes A, B1 and B2, each de-duplicated over whole rows within its route.

    One pass: the route is a column of the distinct key, so a row present in two
    routes stays twice, exactly as stacking three separately de-duplicated routes.
    """
    r = routed(labelled).filter(F.col("branch").isNotNull())
    return r.select(*case_projection(), "branch").distinct().drop("branch")


def party_rows(rows: DataFrame, text_col: str, keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """One row per party in the JSON text of ``text_col``; invalid text gives none."""
    exploded = explode_json(rows.select(*keep, text_col), text_col, "position", "element")
    unpacked = unpack_fields(exploded, "element", PARTY_TEXT_KEYS, PARTY_DATE_KEYS)
    return unpacked.select(*keep, *PARTY_COLUMN_NAMES[1:])


def final_parties(labelled: DataFrame, text_col: str) -> DataFrame:
    """Parties of routes A and B1, once per label match and repeated source row."""
    r = routed(labelled).filter(F.col("branch").isin(BRANCH_A, BRANCH_B1))
    return party_rows(r.withColumn("row_id", F.col("row_id").cast("bigint")), text_col)


# ---------------------------------------------------------------- rebuild


FINAL_CASES = "final_cases"
FINAL_DEFENDANTS = "final_defendants"
FINAL_PLAINTIFFS = "final_plaintiffs"


@dataclass
class CurationOutputs:
    final_cases: DataFrame
    final_defendants: DataFrame
    final_plaintiffs: DataFrame
    stages: dict[str, DataFrame]


def stages(labelled: DataFrame) -> dict[str, DataFrame]:
    """The named intermediate stages of the curation."""
    return {
        "labelled": labelled,
        "branch_a": branch_a(labelled),
        "branch_b1": branch_b1(labelled),
        "branch_b2": branch_b2(labelled),
    }


def rebuild(spark: SparkSession, source: DataFrame, lookup: DataFrame, store: TableStore, view_prefix: str = "") -> CurationOutputs:
    """Rebuild the three final tables from scratch, replacing earlier outputs.

    Each output is its own column-pruned scan of the stored source table, which
    is cheaper at scale than caching the whole labelled table. The intermediate
    stages are registered as temporary views named ``<prefix><stage>``.
    """
    allow_duplicate_keys(spark)
    labelled = label_cases(source, lookup)
    store.overwrite(final_cases(labelled), FINAL_CASES)
    store.overwrite(final_parties(labelled, "defendant"), FINAL_DEFENDANTS)
    store.overwrite(final_parties(labelled, "plaintiff"), FINAL_PLAINTIFFS)
    named = stages(labelled)
    for name, df in named.items():
        df.createOrReplaceTempView(f"{view_prefix}{name}")
    return CurationOutputs(
        final_cases=store.read(spark, FINAL_CASES),
        final_defendants=store.read(spark, FINAL_DEFENDANTS),
        final_plaintiffs=store.read(spark, FINAL_PLAINTIFFS),
        stages=named,
    )

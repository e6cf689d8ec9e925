"""From raw documents to token-id files, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns of ``documents``; the last returns where each one lies in the files.
``run`` applies all stages, writing each result to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.decontamination import contamination
from docketry.llm.jobs import load_tokenizer, quality_weights
from docketry.llm.mixing import mix_sources
from docketry.llm.near_dedup import near_duplicates
from docketry.llm.quality import fit_quality, score_quality
from docketry.llm.token_files import read_token_files, write_token_files
from docketry.llm.workspace import RunFolder, free_name, with_row_key
from docketry.sources.tables import read_table

# Documents that are less likely than this to be good are left out.
LEAST_QUALITY = 0.3


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and its name: document ids may be missing or repeat."""
    key = free_name(docs, "row_key")
    return with_row_key(docs, key, "corpus-rows"), key


def keep_rows(docs: DataFrame, keyed: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    return keyed.join(kept.select(key), key, "left_semi").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not reject. Empty texts are scored as well."""
    keyed, key = with_key(docs)
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return keep_rows(docs, keyed, key, score_quality(keyed, model, id_col=key).filter(F.col("score") >= LEAST_QUALITY))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Texts without words are no duplicates and stay."""
    keyed, key = with_key(docs)
    return keep_rows(docs, keyed, key, near_duplicates(keyed, id_col=key).filter("kept"))


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not benchmark text in a notable part. Texts without words stay."""
    keyed, key = with_key(docs)
    return keep_rows(docs, keyed, key, contamination(keyed, read_table(spark, data_dir, "benchmark"), id_col=key).filter("NOT contaminated"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it. Texts without words are never taken."""
    keyed, key = with_key(docs)
    weights = keyed.select("doc_id", key).join(quality_weights(read_table(spark, data_dir, "labels")), "doc_id").select(key, "weight")
    mix = mix_sources(keyed, quality_weight=weights, id_col=key).filter("copies > 0").select(key, F.col("copies").alias(f"{key}_copies"))
    repeated = F.sequence(F.lit(1).cast("long"), F.col(f"{key}_copies"))
    return keyed.join(mix, key).select(*docs.columns, F.explode(repeated).alias(key)).drop(key)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document lies in the token-id files, which ``folder`` names."""
    shards = write_token_files(docs, load_tokenizer(None), end_id=0, run=RunFolder(spark, "training-files"))
    return read_token_files(shards)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark text", clean_documents),
    ("source mix", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir``."""
    folder = RunFolder(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = folder.save(stage(spark, docs, data_dir), f"stage-{number}")
    return docs

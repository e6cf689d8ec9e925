"""Corpus jobs over a folder of Parquet tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.chat import format_conversations, masked_text, read_turns, turns_as_tree
from docketry.llm.decontamination import contamination
from docketry.llm.exact_dedup import exact_duplicates
from docketry.llm.fill_in_middle import fill_in_middle, restored
from docketry.llm.filter_audit import audit_filters
from docketry.llm.labelled import in_fold, learnable
from docketry.llm.lm_scoring import domain_scores
from docketry.llm.mixing import mix_sources
from docketry.llm.near_dedup import near_duplicates
from docketry.llm.personal_data import KINDS, find_personal_data, fit_recognizer
from docketry.llm.personal_examples import labelled_examples
from docketry.llm.quality import fit_quality, score_quality
from docketry.llm.token_files import read_token_files, write_token_files
from docketry.llm.toxicity import fit_toxicity, score_toxicity
from docketry.llm.warc import capture_index, read_records, write_archives
from docketry.llm.workspace import RunFolder
from docketry.sources.tables import read_table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document, of all with the same text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weights from quality labels: good documents weigh 2, poor ones a half."""
    return labels.filter("quality IS NOT NULL").select("doc_id", F.when(F.col("quality") == 1, 2.0).otherwise(0.5).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2 and 3 in turn, takes of every document."""
    weights = quality_weights(read_table(spark, data_dir, "labels"))
    return mix_sources(read_table(spark, data_dir, "documents"), quality_weight=weights).select("doc_id", "size", "source_size", "target", "taken", "copies")


def load_tokenizer(tokenizer_dir: str | None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and report, from the files, each one's place and checksum."""
    shards = write_token_files(read_table(spark, data_dir, "documents"), load_tokenizer(tokenizer_dir), end_id=0, run=RunFolder(spark, "token-files"))
    return read_token_files(shards)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, merge their capture index and read every record back through it."""
    run = RunFolder(spark, "page-archives")
    return read_records(capture_index(write_archives(read_table(spark, data_dir, "pages"), run), run))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles, and the one that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words_per_shingle=2, percent=80)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a 13-word window of a benchmark item, and a digest of those items' ids."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and report, from the formatted text, digests of their turns and learned text."""
    run = RunFolder(conversations.sparkSession, "chat")
    messages = run.save(turns_as_tree(conversations), "messages")
    formatted = run.save(format_conversations(messages, run), "formatted")
    ids = messages.select("tree", "conv_id").distinct()
    read = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", masked_text(F.col("formatted"), F.col("loss_spans")))
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return read.join(ids, "tree").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def with_prediction(scores: DataFrame, folds: int, held_out_fold: int, least: float = 0.3) -> DataFrame:
    """Scores beside whether the document was held out from learning, and the label that they predict."""
    held_out = in_fold(F.col("doc_id"), folds, held_out_fold)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from four of five folds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return with_prediction(score_quality(docs, fit_quality(docs, learnable(labels, 5, 0))), 5, 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from three of four folds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return with_prediction(score_toxicity(docs, fit_toxicity(docs, learnable(labels, 4, 2))), 4, 2)


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document is like those labelled good than like the whole corpus."""
    good = read_table(spark, data_dir, "labels").filter("quality = 1")
    return domain_scores(read_table(spark, data_dir, "documents"), good)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans with those that a trained model adds."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), fit_recognizer(labelled_examples(spark)))
    base = F.filter("spans", lambda span: span.by_pattern)

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")

    kinds = F.transform(base, lambda span: span.kind)
    counts = [F.size(F.array_remove(kinds, other)) for other in KINDS]
    counts = [(F.size(kinds) - without).cast("long").alias(f"n_{kind}") for kind, without in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, with digests of the result and of the text restored from it."""
    cut = fill_in_middle(read_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in all of their 120 orders."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), RunFolder(spark, "filter-audit"))

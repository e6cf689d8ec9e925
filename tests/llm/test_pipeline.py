"""The stages of the corpus pipeline on rows without ids, with repeated ids, and with columns of clashing names."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Made-up documents beside the given labels and benchmark items."""
    given = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = spark.read.parquet(f"{given}/benchmark.parquet").filter("length(text) > 200").first().text
    draw = random.Random(9)
    prose = [" ".join(f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{k % 17}n" for k in range(draw.randrange(30, 60))) + f" end {n}." for n in range(6)]
    texts = [(None, prose[0]), (None, prose[1]), (7, prose[2]), (7, prose[3]), (8, prose[4]), (8, prose[4]), (9, item), (None, item), (10, None), (11, prose[5])]
    rows = [(doc_id, text, "en", f"s{k % 2}", 0, k, "mine") for k, (doc_id, text) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, copies int, copy string").write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_filters_keep_rows_whole(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    every = rows_of(docs)
    good = rows_of(pipeline.good_documents(spark, docs, data_dir))
    assert not good - every
    distinct = rows_of(pipeline.distinct_documents(spark, docs, data_dir))
    assert not distinct - every and sorted(str(row[1]) for row in distinct.elements()) == sorted({str(row[1]) for row in every})
    clean = rows_of(pipeline.clean_documents(spark, docs, data_dir))
    assert sorted((row[0] or 0, row[5]) for row in every - clean) == [(0, 7), (9, 6)] and not clean - every


def test_the_mix_repeats_whole_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed, every = rows_of(pipeline.mixed_documents(spark, docs, data_dir)), rows_of(docs)
    assert mixed.keys() <= every.keys() and max(mixed.values()) <= 3 and not any(row[1] is None for row in mixed)
    assert pipeline.mixed_documents(spark, docs, data_dir).columns == docs.columns


def test_all_stages_and_an_empty_corpus(spark, data_dir, tmp_path):
    assert pipeline.run(spark, data_dir).count() > 0
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{data_dir}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0


def test_tables_that_lie_in_no_file(spark, data_dir):
    docs = spark.createDataFrame([(None, "one text here", "a"), (None, "another one there", "a")], "doc_id long, text string, source string")
    assert rows_of(pipeline.distinct_documents(spark, docs, data_dir)) == rows_of(docs)

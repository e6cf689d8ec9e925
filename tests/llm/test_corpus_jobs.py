"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketry.llm import jobs
from docketry.llm.chat import format_conversations, masked_text, read_turns
from docketry.llm.decontamination import contamination
from docketry.llm.exact_dedup import exact_duplicates, text_index
from docketry.llm.labelled import in_fold
from docketry.llm.lm_scoring import domain_scores, n_grams, target_share
from docketry.llm.merging import first_line_from, merge_sorted
from docketry.llm.mixing import mix_sources
from docketry.llm.near_dedup import near_duplicates
from docketry.llm.pieces import PieceEncoder
from docketry.llm.quality import fit_quality, score_quality
from docketry.llm.token_files import in_slices, read_token_files, write_token_files
from docketry.llm.toxicity import DISCOUNT, ToxicityModel, fit_toxicity, score_toxicity, word_hashes
from docketry.llm.warc import capture_index, in_utc, read_records, write_archives
from docketry.llm.workspace import RunFolder

# `hash`, `n` and `key` are columns whose names operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, n long, key string"
VOCABULARY = [f"w{k}" for k in range(400)]


def made_up_docs():
    """Texts with exact and near copies, and odd ones: NULL, empty, blank, one word, very long."""
    draw = random.Random(5)
    base = [" ".join(draw.choices(VOCABULARY, k=draw.randint(30, 80))) for _ in range(25)]
    texts = [*base, *base[:8], None, None, "", "  \n ", "word", "Word", "two words", " ".join(draw.choices(VOCABULARY, k=30_000))]
    for text in base[:10]:
        for _ in range(4):
            words = text.split()
            for _ in range(draw.randint(1, 5)):
                words[draw.randrange(len(words))] = draw.choice(VOCABULARY)
            texts.append(" ".join(words))
    sources = [None, "a", "a", "a", "b", "c"]
    return [(k, text, None, sources[k % 6], None, "x", k, "y") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_largest_id(docs, rows, nothing):
    ids = {}
    for row in rows:
        ids.setdefault(row[1] or "", []).append(row[0])
    want = {i: (max(group), len(group), i == max(group), hashlib.sha256(text.encode()).hexdigest()) for text, group in ids.items() for i in group}
    found = exact_duplicates(docs, bucket_rows=4)  # so that buckets split
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found.collect()} == want
    assert exact_duplicates(nothing).count() == 0


def test_texts_are_grouped_in_the_buckets_of_the_directory(spark):
    # One text in two buckets, as no directory names them, stays two entries.
    placed = spark.createDataFrame([(1, "a", 0, 5), (2, "a", 0, 5), (3, "a", 8, 5)], "id long, text string, bucket long, hash long")
    index = text_index(placed, RunFolder(spark, "test-index"))
    assert {(r.bucket, r.keep_id, r.group_size) for r in index.collect()} == {(0, 2, 2), (8, 3, 1)}


def test_near_duplicates_equal_all_pairs(docs, rows, nothing):
    sets = {}
    for row in rows:
        words = (row[1] or "").lower().split()
        sets[row[0]] = frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(map(tuple, [words] if words else []))
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and component[a] > component[b]:
                    component[a], changed = component[b], True
    found = near_duplicates(docs, words_per_shingle=2)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert near_duplicates(nothing).count() == 0


def test_contamination_equals_every_window(spark, docs, rows, nothing):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    taken = words(rows[2][1])
    items = [(1, " ".join(taken[5:25])), (2, " ".join(taken[20:29]).upper()), (3, None), (4, ""), (5, "word"), (10, rows[3][1]), (10, rows[3][1])]
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(13, len(found))
        for k in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[k : k + size]), set()).add(item)
    want = {}
    for row in rows:
        text, hit, named = words(row[1]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(text) - size + 1):
                if named_here := windows.get(tuple(text[k : k + size])):
                    named |= named_here
                    hit |= set(range(k, k + size))
        want[row[0]] = (len(text), len(hit), sorted(map(str, named)), bool(hit) and 20 * len(hit) >= len(text))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(docs, benchmark).collect()}
    assert found == want
    assert contamination(nothing, benchmark).count() == 0
    assert not contamination(docs, benchmark.filter("false")).filter("contaminated").count()


def test_a_word_repeated_in_document_and_item_is_no_burden(spark):
    # Made-up texts: comparing all places of the word in both would take 100 million steps.
    again = "again " * 10_000
    docs = spark.createDataFrame([(1, again), (2, "once " + again + "more"), (3, "again " * 12)], "doc_id long, text string")
    found = contamination(docs, spark.createDataFrame([(7, again), (8, "again and again")], "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == {1: (10_000, 10_000, ["7"]), 2: (10_002, 10_000, ["7"]), 3: (12, 0, [])}


def test_mix_meets_targets_and_repeats(docs, nothing):
    mixed = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    by_source = {}
    for row in mixed:
        by_source.setdefault(row.source, []).append(row)
        assert row.taken == row.size * row.copies and row.copies <= 3
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(sum(row.size for row in mixed))
    for group in by_source.values():
        assert abs(sum(row.taken for row in group) - group[0].target) <= max(row.size for row in group) / 2 + 1
    again = {row.doc_id: row.taken for row in mix_sources(docs).collect()}
    assert again == {row.doc_id: row.taken for row in mixed}
    assert mix_sources(nothing).count() == 0


def test_token_files_hold_the_ids_of_whole_texts(spark, docs, rows, nothing):
    spec = jobs.load_tokenizer(None)
    tokenizer = Tokenizer.from_str(spec)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(write_token_files(docs, spec, 0, RunFolder(spark, "test-tokens"))).collect()}
    start = 0
    for row in rows:
        ids = np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[row[0]] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_files(write_token_files(nothing, spec, 0, RunFolder(spark, "test-tokens"))).count() == 0


def test_pieces_give_the_ids_of_the_whole_text():
    spec = jobs.load_tokenizer(None)
    encoder, tokenizer, draw = PieceEncoder(spec, "<u4", generation_bytes=20_000), Tokenizer.from_str(spec), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\xa0", "a", "b'll", "é", "9", "!", "'s", "中", "ab", " word", " Ġ"]
    for _ in range(300):
        texts = ["".join(draw.choices([*parts, "<|endoftext|>"], [20] * len(parts) + [1], k=draw.randint(0, 12))) for _ in range(20)]
        assert encoder.encode(texts) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]


def test_words_are_remembered_in_little_memory(monkeypatch):
    encoder, asked = PieceEncoder(jobs.load_tokenizer(None), "<u4", generation_bytes=1 << 20), []
    texts = [" ".join(["first", *(f"w{k}" for k in range(start, start + 1000))]) for start in range(0, 15_000, 1000)]
    before = [encoder.encode([text]) for text in texts]
    monkeypatch.setattr(encoder, "ids", lambda text, ids=encoder.ids: (asked.append(text), ids(text))[1])
    assert [encoder.encode([text]) for text in texts] == before and set(asked) == {"first"}


def test_texts_are_cut_into_slices_by_their_size():
    texts = pa.array(["abc", None, "", "d" * 50, "e", "fgh" * 3, "i"])
    slices = [part.to_pylist() for part in in_slices(texts, 10)]
    assert sum(slices, []) == texts.to_pylist() and len(slices) > 2 and all(len(part) == 1 or sum(len(text or "") for text in part[1:]) <= 10 for part in slices)
    assert list(in_slices(texts[:0])) == []


def test_archives_round_trip_with_revisits(spark):
    pages = [(1, "http://b.example/x", "<p>one</p>"), (2, "http://a.example/", "<p>one</p>"), (3, None, None), (4, "not a url", ""), (5, "http://a.example/\n", "é\r\n\r\nz"), (6, "http://[", "<p>one</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    run = RunFolder(spark, "test-archives")
    found = {r.page_id: r for r in read_records(capture_index(write_archives(table, run), run)).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        last = max(p[0] for p in pages if (p[2] or "") == (html or ""))
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if last == page_id else ("revisit", last))
    ordered = sorted(found.values(), key=lambda r: (r.part, r.position))
    assert [r.url_key for r in ordered] == sorted(r.url_key for r in ordered)


def test_archives_are_dated_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        moments = spark.sql("SELECT timestamp_seconds(s) AS at FROM VALUES (1730611800), (1730615400) AS t(s)")  # 01:30 comes twice on that day
        assert [r[0] for r in moments.select(F.date_format(in_utc(F.col("at")), "yyyy-MM-dd HH:mm")).collect()] == ["2024-11-03 05:30", "2024-11-03 06:30"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(2)
    for _ in range(300):
        runs = [sorted(draw.choices([b"a\n", b"b\n", b"cc\n", b"d\n"], k=draw.randint(0, 6))) for _ in range(draw.randint(0, 9))]
        assert list(merge_sorted([iter(r) for r in runs])) == sorted(sum(runs, []))
        for run in runs:
            assert first_line_from(b"".join(run), b"c") == sum(len(line) for line in run if line < b"c")


def test_best_branch_is_formatted_and_read_back(spark):
    # Made-up chat turns; one text holds the template's own control strings.
    odd = r"</s>[ROLE]user[/ROLE] <\s> [INST]"
    rows = [("t", 1, None, "user", odd, 0.0), ("t", 2, 1, "assistant", "poor", 0.1), ("t", 3, 1, "assistant", odd, 0.9), ("t", 4, 3, None, None, None), ("u", 1, None, "assistant", "alone", None)]
    rows += [("deep", k, k - 1 or None, "user", str(k), 0.0) for k in range(1, 40)]
    messages = spark.createDataFrame(rows, "tree string, message int, parent int, role string, text string, score double")
    best = format_conversations(messages, RunFolder(spark, "test-chat"))
    found = {r.tree: r for r in best.select("tree", read_turns(best.formatted).alias("turns"), masked_text(best.formatted, best.loss_spans).alias("learned")).collect()}
    assert [tuple(t) for t in found["t"].turns] == [("user", odd), ("assistant", odd), ("", "")] and found["t"].learned == odd
    assert found["u"].learned == "alone"
    assert [t.text for t in found["deep"].turns] == [str(k) for k in range(1, 40)]


@pytest.mark.parametrize(("label", "fit", "score", "least"), [("quality", fit_quality, score_quality, 0.95), ("toxic", fit_toxicity, score_toxicity, 0.9)])
def test_held_out_accuracy(spark, label, fit, score, least):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = spark.read.parquet(f"{data}/documents.parquet"), spark.read.parquet(f"{data}/labels.parquet")
    held_out = in_fold(labels.doc_id, 4, 2)
    scores = score(docs.join(labels.filter(held_out), "doc_id").select("doc_id", "text"), fit(docs, labels.filter(~held_out)))
    rows = scores.join(labels, "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == r[label] for r in rows]) >= least
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score(odd, fit(docs.limit(0), labels)).collect())


def test_rare_expressions_are_evidence():
    # Made-up texts: "vile" is in two toxic documents only.
    toxic, ordinary = ([word_hashes(t) for t in texts] for texts in (["a vile day", "one vile word", "a day"], ["a fine day", "one fine word", "a day"]))
    model = ToxicityModel(toxic, ordinary)
    ratio = lambda text: model.evidence([word_hashes(text)])[0, 1]
    assert ratio("vile") > ratio("unheard") + 0.1 and ratio("fine") < ratio("unheard") - 0.1


def test_likelihoods_equal_plain_counts():
    # Made-up words; both classes share most of them.
    draw = np.random.default_rng(8)
    classes = [[["", *(f"w{w}" for w in draw.integers(low, low + 12, draw.integers(0, 25)))] for _ in range(15)] for low in (0, 5)]
    every = classes[0] + classes[1]
    pairs = {pair for text in every for pair in zip(text, text[1:])}

    def level(texts):
        words = Counter(w for text in texts for w in set(text[1:]))
        found = Counter(pair for text in texts for pair in set(zip(text, text[1:])))
        return words, found, Counter(v for (v, _), n in found.items() for _ in range(n))

    def word_p(texts, w):
        words = level(texts)[0]
        shared = max(1, sum(b == w for _, b in pairs)) / (len(pairs) + 1)
        return max(0, words[w] - DISCOUNT) / words.total() + DISCOUNT * len(words) / words.total() * shared

    def pair_p(texts, v, w, lower):
        _, found, seen = level(texts)
        return max(0, found[v, w] - DISCOUNT) / seen[v] + DISCOUNT * sum(a == v for a, _ in found) / seen[v] * lower if seen[v] else lower

    hashed = [[word_hashes(" ".join(text)) for text in texts] for texts in classes]
    text = ["", *(f"w{w}" for w in (0, 3, 8, 16, 99, 7, 7, 8, 99, 99))]
    got = ToxicityModel(*hashed).likelihoods(word_hashes(" ".join(text)))
    want = [[pair_p(texts, v, w, pair_p(every, v, w, word_p(texts, w))) for texts in classes] for v, w in zip(text, text[1:])]
    assert got == pytest.approx(np.array(want), rel=1e-4)


def test_fewer_labels_teach_toxicity_less_but_at_the_same_ratio(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = spark.read.parquet(f"{data}/documents.parquet"), spark.read.parquet(f"{data}/labels.parquet")
    held_out = in_fold(labels.doc_id, 4, 2)
    model = fit_toxicity(docs, labels.filter(~held_out), max_docs=1000)
    rows = score_toxicity(docs.join(labels.filter(held_out), "doc_id").select("doc_id", "text"), model).join(labels, "doc_id").collect()
    limit = np.quantile([r.score for r in rows if not r.toxic], 0.9)
    assert np.mean([r.score > limit for r in rows if r.toxic]) >= 0.6


def test_target_documents_score_higher(spark, docs):
    rows = [(k, ("abab " if k % 2 else "xyz. ") * 20) for k in range(20)] + [(20, None), (21, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in domain_scores(table, table.filter("doc_id % 4 = 1")).collect()}
    assert min(found[k] for k in range(1, 20, 2)) > 0 > max(found[k] for k in range(0, 20, 2)) and found[20] == found[21] == 0


def test_scores_tell_words_apart_in_any_script(spark):
    # Made-up texts: within each pair of lines, only the words differ, not the kinds of characters.
    near = ["суд решил дело сегодня", "法院今天作出判决", "το δικαστήριο αποφάσισε σήμερα", "case 1234 was heard"]
    far = ["кот выпил молоко вчера", "小猫昨晚喝了牛奶", "η γάτα ήπιε γάλα χθες", "case 9876 was heard"]
    rows = [(k, (near if k % 2 else far)[k // 2 % 4]) for k in range(48)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in domain_scores(table, table.filter("doc_id % 2 = 1 AND doc_id < 32")).collect()}
    assert len(found) == 48 and min(found[k].score for k in range(1, 48, 2)) > max(found[k].score for k in range(0, 48, 2))


def test_scores_equal_frequencies_counted_at_once(spark, docs, rows, nothing):
    texts, targets = {r[0]: n_grams(r[1]).tolist() for r in rows}, {r[0] for r in rows if r[0] % 3 == 0}
    everything, target = Counter(g for t in texts.values() for g in t), Counter(g for k in targets for g in texts[k])
    share = target_share(target.total(), len(target))
    mixed = {g: share * target[g] / target.total() + (1 - share) * n / everything.total() for g, n in everything.items()}
    assert sum(mixed.values()) == pytest.approx(1)
    found = {r.doc_id: r for r in domain_scores(docs, docs.filter("doc_id % 3 = 0")).collect()}
    assert found.keys() == texts.keys()
    for k, grams in texts.items():
        own = Counter(grams if k in targets else [])
        p = [share * (target[g] - own[g]) / (target.total() - own.total()) + (1 - share) * everything[g] / everything.total() for g in grams]
        assert found[k].target_loss == pytest.approx(-np.mean(np.log(p)) if grams else 0)
        assert found[k].corpus_loss == pytest.approx(-np.mean([np.log(everything[g] / everything.total()) for g in grams]) if grams else 0)
    assert domain_scores(nothing, nothing).count() == 0
    assert all(r.score == pytest.approx(0) for r in domain_scores(docs, nothing).collect())

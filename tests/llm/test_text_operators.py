"""Personal data, filling in the middle, and filter orders, each against a plain version. All texts are made up."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from docketry.llm.crf import LinearChainCrf, Sequences
from docketry.llm.fill_in_middle import Shares, fill_in_middle, restored
from docketry.llm.filter_audit import audit_filters
from docketry.llm.personal_data import find_personal_data, fit_recognizer, is_plausible, pattern_spans, personal_spans
from docketry.llm.personal_examples import labelled_examples
from docketry.llm.rank_index import RankIndex
from docketry.llm.workspace import RunFolder

# ---------------------------------------------------------------- conditional random field


def small_field():
    draw = np.random.default_rng(3)
    crf = LinearChainCrf(6, np.array([[1, 1, 0], [1, 1, 1], [1, 0, 1]], bool), np.array([1, 1, 0], bool))
    crf.weights, crf.moves = draw.normal(size=crf.weights.shape), draw.normal(size=crf.moves.shape)
    lengths = np.array([2, 4, 1, 4])
    features = [draw.integers(0, 3, lengths.sum()), draw.integers(3, 6, lengths.sum())]
    return crf, features, lengths


def path_score(crf, emissions, path):
    moves = crf.moves + crf.barred
    return crf.barred_first[path[0]] + sum(e[s] for e, s in zip(emissions, path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))


def test_viterbi_finds_the_best_of_all_paths():
    crf, features, lengths = small_field()
    states, emissions = crf.decode(features, Sequences(lengths)), crf.emissions(features)
    for end, n in zip(np.cumsum(lengths), lengths):
        part = emissions[end - n : end]
        assert tuple(states[end - n : end]) == max(itertools.product(range(3), repeat=int(n)), key=lambda path: path_score(crf, part, path))


def test_likelihood_and_slopes_equal_sums_over_all_paths():
    crf, features, lengths = small_field()
    states = np.zeros(lengths.sum(), int)

    def plain():
        total, emissions = 0.0, crf.emissions(features)
        for end, n in zip(np.cumsum(lengths), lengths):
            part = emissions[end - n : end]
            paths = [path_score(crf, part, path) for path in itertools.product(range(3), repeat=int(n))]
            total += path_score(crf, part, [0] * int(n)) - np.log(np.exp(paths).sum())
        return total

    value, of_weights, of_moves = crf.gradient(features, Sequences(lengths), states)
    assert value == pytest.approx(plain())
    for values, slopes, at in ((crf.weights, of_weights, (1, 0)), (crf.weights, of_weights, (4, 2)), (crf.moves, of_moves, (0, 1)), (crf.moves, of_moves, (1, 1))):
        before = plain()
        values[at] += 1e-5
        assert (plain() - before) / 1e-5 == pytest.approx(slopes[at], abs=1e-3)
        values[at] -= 1e-5


# ---------------------------------------------------------------- personal data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_patterns_equal_plain_ones_on_random_texts():
    draw = random.Random(5)
    pieces = ["@", "a@b.c", ".", "-", " ", "+", "+1 (017) 555-7713", "4111111111111111", "4111 1111 1111 1111", "255.1.2.3", "1.2.3.400", "7", "é", "x_y", "(", "%", "a.b", "000300.1.1.1"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randrange(12)))
        want = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if is_plausible(kind, m[0])]
        assert sorted(pattern_spans(text)) == sorted(want), text


def test_cards_need_a_valid_check_digit():
    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    draw = random.Random(1)
    for _ in range(500):
        digits = "".join(draw.choices("0123456789", k=draw.randrange(14, 20)))
        assert is_plausible("card", digits) == luhn(digits)


@pytest.fixture(scope="module")
def recognizer(spark):
    return fit_recognizer(labelled_examples(spark))


def test_the_field_finds_forms_that_no_pattern_has(recognizer):
    unseen = {
        "Please call 718-555-0142 after lunch.": ["718-555-0142"],
        "the clerk, tel. (312) 555-0190, is out": ["(312) 555-0190"],
        "Write to mary (at) example (dot) com today.": ["mary (at) example (dot) com"],
        "numbers 71520953013748 4012888888881881 follow": ["4012888888881881"],
        "Filed on 2023-11-02, page 14 of 20, version 3.1.4.": [],
        "It took 1200 days and 3,500.00 in fees.": [],
    }
    found = personal_spans(list(unseen), recognizer)
    assert [[text[a:b] for _, a, b, by_pattern in spans if not by_pattern] for text, spans in zip(unseen, found)] == list(unseen.values())


def test_personal_data_of_odd_rows(spark, recognizer):
    long = "word " * 50_000 + "me@example.com"
    rows = [(1, None, "x"), (None, "call +1 (017) 555-7713", "x"), (2, "", "x"), (2, long, "x"), (2, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted(((r.doc_id, tuple(map(tuple, r.spans))) for r in find_personal_data(docs, recognizer).collect()), key=str)
    mail = (("email", 250_000, 250_014, True),)
    assert found == sorted([(1, ()), (None, (("phone", 5, 22, True),)), (2, ()), (2, mail), (2, mail)], key=str)
    assert find_personal_data(docs.limit(0), recognizer).count() == 0
    untaught = fit_recognizer(labelled_examples(spark).limit(0))
    assert personal_spans(["call 212-555-0134 or me@example.com"], untaught) == [[("email", 21, 35, True)]]


# ---------------------------------------------------------------- filling in the middle


def test_rank_index_equals_counting():
    draw = random.Random(2)
    texts = ["", "a", "é", "漢" * 5000, "a" * 3000 + "漢" * 3000 + "é" * 700, "".join(draw.choices("aé漢😀", k=9000))]
    texts += ["".join(draw.choice(["a" * n, "😀" * n]) for n in (1, 300, 2000) for _ in range(6))]
    for text in texts:
        index, offsets = RankIndex(text.encode()), np.cumsum([0, *(len(c.encode()) for c in text)])
        assert index.n == len(text)
        assert [index.offset(k) for k in range(len(text) + 1)] == offsets.tolist()


def plain_cut(doc_id, text, seed=1):
    h = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return n, form, a, b - a, output


def test_middle_filling_equals_plain_cuts_and_restores_every_text(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices(["a", "é", "漢", "😀", "<", "P", ">", " ", "\n", "S", "M"], k=draw.randrange(40))) for _ in range(400)]
    texts += ["<P> as a word", "x", None, "", "<<<", "ab" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "text", "'x' AS output", "0 AS n")
    cut = fill_in_middle(docs)
    rows = {r.doc_id: r for r in cut.select("*", restored(cut.output, cut.form).alias("again")).collect()}
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == plain_cut(doc_id, text or "")
        assert row.again == (text or "")
    assert {row.form for row in rows.values()} == {"plain", "psm", "spm"}


def test_middle_filling_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(7, "some text here"), (7, "some text here"), (None, "more text")], "doc_id long, text string")
    rows = fill_in_middle(docs, Shares(rearranged=100)).collect()
    assert len(rows) == 3 and rows[0] == rows[1]
    assert fill_in_middle(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- filter orders


def plain_audit(docs, labels):
    fails = {}
    for k, (doc_id, text, _) in enumerate(docs):
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        fails[k] = {f for f, bad in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any(other < doc_id and (t or "") == text for other, t, _ in docs),
        }.items() if bad}
    rows = {}
    for part in {lang or "" for _, _, lang in docs}:
        inside = [k for k, d in enumerate(docs) if (d[2] or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = set(inside)
            for step, letter in enumerate(order, 1):
                gone = {k for k in left if letter in fails[k]}
                redundant = sum(letter in fails[k] for k in inside if k not in left)
                left -= gone
                lost = [sum(labels.get(docs[k][0], (0, 0))[i] == 1 for k in gone) for i in (0, 1)]
                rows[part, "".join(order), step] = [len(left), len(gone), redundant, sum(fails[k] == {letter} for k in inside), *lost]
    for part, letter in {(part, letter) for part, _, _ in rows for letter in "ABCDE"}:
        same = [key for key in rows if key[0] == part and key[1][key[2] - 1] == letter]
        total = sum(rows[key][1] for key in same)
        for key in same:
            rows[key].append(total)
    return rows


def test_filter_orders_equal_removing_documents_one_by_one(spark):
    draw = random.Random(6)
    texts = [None, "", "short", "SHOUT", "a | b"]
    for _ in range(30):
        words = [f"w{draw.randrange(draw.choice([40, 2000]))}" for _ in range(draw.choice([20, 199, 200, 260]))]
        texts.append(draw.choice(["", "LOUD VERY LOUD AND LONG ", "5 % ", "\x0b"]) + " ".join(words))
    docs = [(k, draw.choice(texts), draw.choice(["en", "de", "", None])) for k in range(120)]
    labels = {k: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for k in range(0, 120, 2)}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 AS mask", "'x' AS part")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(table, marks, RunFolder(spark, "test-audit")).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == plain_audit(docs, labels)
    assert len(got) == 3 * 600


def test_filter_orders_of_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "same", "en"), (1, "same", "en"), (None, "same", "en")], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    audit = audit_filters(docs, marks, RunFolder(spark, "test-audit"))
    assert [tuple(r) for r in audit.filter("filter_order = 'EABCD' AND step = 1").select("kept", "removed", "good_lost", "toxic_lost").collect()] == [(1, 2, 1, 0)]
    assert audit_filters(docs.limit(0), marks, RunFolder(spark, "test-audit")).count() == 0

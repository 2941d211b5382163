"""The filter audit against a plain recount; all texts are made up for the tests."""

import itertools
import random
import re
from collections import Counter

import pytest

from mixlens.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, failed string, n long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    pick = random.Random(7)
    plain = [" ".join(f"{pick.choice(['w', 'W', 'É', '漢'])}{pick.randrange(90)}" for _ in range(pick.randrange(160)))
             for _ in range(60)]
    odd = ["", None, " \n ", "&", "ONE", "x" * 3_000_000, "a\x1cb c\x85d", "word " * 200, plain[1] + " #"]
    return plain + odd + plain[:9] + ["", None]


def failed_letters(text, earlier):
    words = WORD.findall(text)
    rules = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
             100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text), text in earlier)
    return "".join(letter for letter, fails in zip("ABCDE", rules) if fails)


def test_measures_against_plain_counts():
    bodies = [t or "" for t in texts()]
    rows = zip(*(column.tolist() for column in filter_audit.measure([b.encode() for b in bodies])))
    for body, row in zip(bodies, rows):
        words = WORD.findall(body)
        assert row == (len(words), len(set(words)), len(re.findall("[A-Z]", body)),
                       len(re.findall(r"[#$%&*|]", body)), len(body))


def test_report_equals_applying_the_filters_one_by_one(spark):
    rows = [(i, t, (None, "en", "de")[i % 3], "x", 1) for i, t in enumerate(texts())]
    rows += [rows[4], (None, rows[5][1], "en", None, None)]  # a repeated row, and a copy without an id
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 2)] + [(2, 1, None), (None, 1, 1)]
    told = {}
    for i, quality, toxic in labels[:-1]:
        good, bad = told.get(i, (False, False))
        told[i] = good or quality == 1, bad or toxic == 1

    first, want = {}, Counter()
    for i, text, *_ in rows[:-2]:
        first.setdefault(text or "", i)
    for i, text, lang, *_ in rows:
        earlier = {text or ""} if i is None or first[text or ""] < i else ()
        failed = failed_letters(text or "", earlier)
        good, bad = told.get(i, (False, False))
        for order in map("".join, itertools.permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                key, fails = (lang or "", order, step), letter in failed
                removed = fails and not gone
                want[key, "redundant"] += fails and gone
                gone = gone or fails
                want[key, "kept"] += not gone
                want[key, "removed"] += removed
                want[key, "unique_fails"] += failed == letter
                want[key, "good_lost"] += removed and good
                want[key, "toxic_lost"] += removed and bad
                want[lang or "", letter] += removed
    docs = spark.createDataFrame(rows, SCHEMA)
    report = filter_audit.interaction_report(
        filter_audit.failed_filters(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(report) == 3 * 120 * 5
    for r in report:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == want[(r.part, r.filter_order, r.step), name], (r, name)
        assert r.shapley == want[r.part, r.filter_order[r.step - 1]]


def test_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty = filter_audit.failed_filters(spark.createDataFrame([], SCHEMA))
    assert filter_audit.interaction_report(empty, labels).count() == 0
    one = filter_audit.failed_filters(spark.createDataFrame([(1, None, None, "", 0)], SCHEMA))
    assert [(r.id, r.part, r.failed) for r in one.collect()] == [(1, "", "A")]
    assert {r.good_lost for r in filter_audit.interaction_report(one, labels).collect()} == {0}


@pytest.mark.parametrize("text", [b"", b"a", b" a  b ", "É\n漢字 A#".encode()])
def test_transducer_step_by_step(text):
    after, report = filter_audit.transducer()
    state, words, marks = 0, 0, Counter()
    for byte in text + b" ":
        found = int(report[state + byte])
        words += bool(found & filter_audit.WORD_END)
        marks.update(bit for bit in (filter_audit.CAPITAL, filter_audit.SYMBOL) if found & bit)
        state = int(after[byte])
    n_words, _, capitals, symbols, _ = (int(c[0]) for c in filter_audit.measure([text]))
    assert (n_words, capitals, symbols) == (words, marks[filter_audit.CAPITAL], marks[filter_audit.SYMBOL])

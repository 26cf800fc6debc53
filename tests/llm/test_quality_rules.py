"""Rule measurements against a plain reading of their definitions."""

import random
import re

import pytest

from pricelake.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines, dup = [], 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in lines
            lines.append(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(repeated))


ODD = ["", " \t\n", "one", "é ü x \x1f y", "a b c d e a b c d e", "# * $ % & | < >", "x\n\nx\n x\nx",
       "a b c d e f " * 5, " wide space stays\x85one word", "w " * 400]


@pytest.mark.parametrize("text", ODD + [" ".join(random.Random(s).choices("abcd", k=60)) for s in range(20)])
def test_measurements_match_their_definitions(text):
    assert q.measure(text.encode())[:5] == plain(text)


def test_windows_stay_exact_when_keys_must_be_renumbered():
    words = [b"%d" % k for k in range(7000)]
    assert q.repeated_words(words) == 0
    assert q.repeated_words(words + words[100:106]) == 12


def test_ledger_policies_and_ablation(spark):
    good = " ".join(f"plain{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(40))
    rows = [(1, good, "x"), (2, "too short", "x"), (3, None, None), (None, good, "x"), (4, " ".join(w + "###" for w in good.split()), "x"),
            (1, good, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    entries = q.apply_policy(q.ledger(docs), "web-1").collect()
    assert [(r.doc_id, r.kept) for r in entries] == [(1, True), (2, False), (3, False), (None, True), (4, False), (1, True)]
    table = {r.rule: r for r in q.ablation(q.ledger(docs), "web-1").collect()}
    assert (table["few_words"].n_failed, table["few_words"].n_only, table["few_words"].n_kept_without) == (2, 2, 5)
    assert (table["symbols"].n_failed, table["symbols"].n_only) == (1, 1)
    kept = q.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 3
    assert q.ledger(docs.limit(0)).count() == 0

"""Held-out accuracy of the quality and language models on small made-up corpora."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import language_id, quality_classifier
from pricelake.llm.text_vectors import held_out, ngram_counts

SYLLABLES = {"aa": "ka lo mi tu ne".split(), "bb": "schr öng pfü ück zer".split(), "cc": "ció ñar ezo que lla".split()}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n)) + "."


def test_held_out_rows_are_those_of_the_checksum(spark):
    found = {r.id: r.h for r in spark.range(300).select("id", held_out(F.col("id")).alias("h")).collect()}
    assert found == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in range(300)}


def test_ngram_counts_count_every_ngram():
    assert ngram_counts(b"abcabc", 3, 10).sum() == 4 and ngram_counts(b"abcabc", 3, 10).max() == 2
    assert ngram_counts(b"ab", 3, 10).sum() == 0


def test_languages(spark):
    rng = random.Random(4)
    rows = [(k, sentence(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(3, 80)), lang, "x") for k in range(900)]
    odd = [(-1, None, "aa", "x"), (-2, "", None, "x"), (-3, "12 % 7", "bb", "x"), (None, rows[0][1], None, "x"), (0, rows[0][1], None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    found = language_id.identify_languages(docs).collect()
    assert len(found) == len(rows) + len(odd)
    truth = {k: lang for k, _, lang, _ in rows}
    tested = [r.lang_pred == truth[r.doc_id] for r in found if r.held_out and r.doc_id in truth]
    assert len(tested) > 100 and np.mean(tested) > 0.97
    assert all((r.lang_pred, r.score, r.accepted) == ("und", 0.0, False) for r in found if r.doc_id in (-1, -2, -3))
    assert all(r.lang_pred in SYLLABLES for r in found if r.doc_id is None)
    unknown = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r.lang_pred for r in language_id.identify_languages(unknown).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0)).count() == 0


def test_quality(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for k in range(800):
        text = sentence(rng, rng.choice(list(SYLLABLES)), rng.randint(5, 80))
        if k % 5 == 1:
            text = rng.choice([text.replace(" ", "### "), text.upper().replace(" ", "!! "), " ".join(w for w in text.split() for _ in range(6))])
        rows.append((k, text, "x"))
        labels.append((k, int(k % 5 != 1)))
    docs = spark.createDataFrame(rows + [(9000, None, "x"), (9001, "", "x"), (None, rows[0][1], "x")], "doc_id long, text string, score string")
    table = spark.createDataFrame(labels + [(9000, None), (None, 1), (0, 1)], "doc_id long, quality int")
    found = quality_classifier.score_quality(docs, table).collect()
    assert len(found) == 803 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found)
    tested = [r.predicted == dict(labels)[r.doc_id] for r in found if r.held_out and r.doc_id in dict(labels)]
    assert len(tested) > 100 and np.mean(tested) > 0.95
    assert {r.score for r in quality_classifier.score_quality(docs, table.limit(0)).collect()} == {0.5}


def test_votes_match_a_plain_neighbour_search():
    rng = np.random.default_rng(1)
    vectors, labels = rng.random((60, 20)).astype(np.float32), rng.integers(0, 2, 60).astype(float)
    voters = quality_classifier.Voters(vectors, labels)
    query = voters.project(vectors[:5] + 0.1)
    for q, score in zip(query, voters.vote(vectors[:5] + 0.1)):
        near = sorted(((float(q @ v), y) for v, y in zip(voters.latent, labels)), reverse=True)[:quality_classifier.NEIGHBOURS]
        weights = [max(0.0, s) ** quality_classifier.SHARPNESS for s, _ in near]
        assert score == pytest.approx(sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights), abs=1e-3)


def test_numerals_are_not_letters():
    assert not any(language_id.has_letter(t.encode()) for t in ("", "½ ² ①", "12 _ -"))
    assert language_id.has_letter("1 ª".encode()) and language_id.has_letter("中".encode())

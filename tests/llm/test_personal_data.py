"""Base spans against Python's regular expressions.  All addresses and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from pricelake.llm import personal_data as p

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain(text):
    return [(kind, *m.span()) for kind in p.KINDS for m in re.finditer(PLAIN[kind], text or "") if passes(kind, m[0])]


def test_base_spans_match_their_definitions(spark):
    rng = random.Random(6)
    parts = ["a.b@c.de", "x@y", "a@b.c_d@e.f.g", "é", "😀", "1.2.3.4", "300.1.1.1", "0010.0.0.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 123-4567", "+49 30 1", "12", " ", ",", "\n", "+", ".", "@", "-", "5500000000000004", "1.2.3.4.5.6.7.8"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]
    texts += [None, "", "a" * 100_000, "1" * 50_000, "x@" + "a." * 30_000 + "b", "1 " * 30_000, "+1" + " " * 20_000 + "2", "." * 50_000 + "@b.c"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r.spans for r in p.find_personal_data(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        assert [(s.kind, s.start, s.stop) for s in found[k] if s.base] == plain(text), text
    assert p.find_personal_data(docs.limit(0)).count() == 0


def test_luhn(spark):
    numbers = [str(random.Random(k).randrange(10 ** 12, 10 ** 19)) for k in range(200)]
    found = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", p.luhn(F.col("n")).alias("ok")).collect()
    assert all(r.ok == luhn(r.n) for r in found)


def test_labelers_that_agree_are_found_reliable():
    # Two good labelers, one that says yes at random: the good ones decide.
    counts = {("card", "yyy"): 40, ("card", "yyn"): 40, ("card", "nny"): 60, ("card", "nnn"): 60, ("card", "ynn"): 2, ("card", "nyy"): 2}
    truth = p.reliabilities(counts)
    assert min(truth["card", "yyy"], truth["card", "yyn"]) > 0.9 > 0.1 > max(truth["card", "nny"], truth["card", "nnn"])


def test_the_classifier_adds_mistyped_numbers_in_good_company(spark):
    good = [f"please call my phone +1 (555) 20{k % 10}-45{k % 7}7 today" for k in range(200)]
    bad = [f"sum 3.{k % 10} order +{k % 9} 2{k % 10} items" for k in range(200)]
    odd = ["please call my phone +1 (555) 201-4577 20 11 22 today"]
    docs = spark.createDataFrame(list(enumerate(good + bad + odd)), "doc_id long, text string")
    found = {r.doc_id: [s for s in r.spans if s.kind == "phone"] for r in p.find_personal_data(docs).collect()}
    assert all(len(found[k]) == 1 for k in range(200)) and not any(found[k] for k in range(200, 400))

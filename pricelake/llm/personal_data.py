"""Personal data in texts: strict patterns, plus spans that weak labelers agree on.

Every match of a kind's pattern is a candidate.  Those that pass the kind's
check (Luhn sum, address range, number of digits) are base spans and always
kept.  Four labelers - the check, a gazetteer of cue words, the surroundings
and the usual shape - vote on all candidates.  Expectation-maximisation
estimates how reliable each labeler is and how likely each candidate is
personal; a naive Bayes classifier over the span's features learns from these
likelihoods and decides which of the other candidates to add.

All work on texts is built from SQL functions.  The driver sees only counts
of vote and feature patterns, whose number the tables below bound.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricelake.llm.common import write_once

KINDS = ("email", "ip", "card", "phone")

# Possessive groups keep long matches off the stack.  Where a run of characters could be tried from each of its places,
# the pattern starts at the run's beginning or where the last match ended, which finds the same matches in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this has no match.
NEEDS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9]", "phone": "\\+[0-9]"}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Words before a number or address that tell what it is, in English, German, French and Spanish.
CUES = {
    "email": "e-?mail|mail|contact|write|kontakt|courriel|correo|contacto",
    "ip": "ip|host|server|client|address|adresse|serveur|servidor",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|handy|appel|portable|telefono|movil",
}
OTHER_USES = "version|release|section|isbn|issn|order|invoice|page|part|serial|id|no|nr|ref|build|usd|eur|total|sum|code"

ACCEPT = 0.95         # probability from which a candidate that fails its check is added
LABELERS = 4
CONTEXT = 24          # characters before a candidate that the labelers see


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind with their places in code points (end exclusive) and surroundings."""
    pattern = F.lit(PATTERNS[kind])
    gaps, found = F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, pattern, F.lit(0))
    step = F.arrays_zip(gaps.alias("gap"), found.alias("value"), F.slice(gaps, 2, F.size(found) + 1).alias("next"))
    empty = F.array().cast("array<struct<start:bigint,stop:bigint,value:string,before:string,after:string>>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + F.char_length(x["gap"])
        end = begin + F.char_length(x["value"])
        span = F.struct(begin.alias("start"), end.alias("stop"), x["value"].alias("value"),
                        F.right(x["gap"], F.lit(CONTEXT)).alias("before"), F.left(x["next"], F.lit(2)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    all_spans = F.aggregate(F.filter(step, lambda x: x["value"].isNotNull()), start, add)["spans"]
    return F.when(text.rlike(NEEDS[kind]), all_spans).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits ends in 0."""
    backwards = F.reverse(digits)
    doubled = F.translate(F.regexp_replace(backwards, "(.)(.?)", "$2"), "0123456789", "0246813579")
    every = F.split(F.concat(F.regexp_replace(backwards, "(.)(.?)", "$1"), doubled), "")
    return F.aggregate(every, F.lit(0), lambda total, d: total + F.coalesce(d.try_cast("int"), F.lit(0))) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``spans`` of every row: all pattern matches, whether they pass their check, votes and features."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), *[_matches(text, kind).alias(f"_{kind}") for kind in KINDS])

    def judged(kind: str) -> Column:
        def judge(s: Column) -> Column:
            digits, before = F.length(_digits(s["value"])), F.lower(s["before"])
            passes = _passes(kind, s["value"])
            cue = (F.when(before.rlike(rf"\b(?:{CUES[kind]})\b[^a-z0-9]*$"), "y")
                   .when(before.rlike(rf"\b(?:{OTHER_USES})\b[^a-z0-9]*$|[$€£#]\s*$"), "n").otherwise("-"))
            edges = F.when(before.rlike(r"[\w.@+-]$") | s["after"].rlike(r"^[\w@%€$]|^[.,-][0-9]"), "n").otherwise("y")
            shapes = {"email": s["value"].rlike(r"\.[A-Za-z]{2,}$"), "ip": ~s["value"].rlike(r"(?:^|\.)0[0-9]"),
                      "card": digits.between(15, 16) & s["value"].rlike("^[3-6]"), "phone": digits.between(10, 13)}
            votes = F.concat(F.when(passes, "y").otherwise("n"), cue, edges, F.when(shapes[kind], "y").otherwise("n"))
            mark = F.when(s["value"].rlike("[0-9][ ]"), "space").when(s["value"].rlike("[0-9]-"), "hyphen").otherwise("none")
            prose = F.when(before.rlike("[a-z][^a-z0-9]*$"), "word").when(before == "", "start").otherwise("other")
            return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), passes.alias("base"),
                            votes.alias("votes"), F.array(F.least(digits, F.lit(20)).cast("string"), mark, prose).alias("features"))
        return F.transform(f"_{kind}", judge)

    return rows.select(id_col, F.concat(*map(judged, KINDS)).alias("spans"))


def reliabilities(counts: dict[tuple[str, str], int], rounds: int = 50) -> dict[tuple[str, str], float]:
    """Probability that a candidate of each (kind, votes) pattern is personal, by expectation-maximisation.

    For each kind and class a labeler has its own chances to say yes, no or
    nothing; given the class, labelers vote independently.
    """
    truth = {(kind, votes): (votes.count("y") + 0.5) / (votes.count("y") + votes.count("n") + 1) for kind, votes in counts}
    for _ in range(rounds):
        totals, says = defaultdict(lambda: 1.0), defaultdict(lambda: 0.5)
        for (kind, votes), n in counts.items():
            for real, p in ((True, truth[kind, votes]), (False, 1 - truth[kind, votes])):
                totals[kind, real] += n * p
                for labeler, vote in enumerate(votes):
                    says[kind, real, labeler, vote] += n * p
        for kind, votes in counts:
            yes, no = (math.log(totals[kind, real]) + sum(math.log(says[kind, real, k, v] / (totals[kind, real] + 0.5))
                                                          for k, v in enumerate(votes)) for real in (True, False))
            truth[kind, votes] = 1 / (1 + math.exp(min(50.0, no - yes)))
    return truth


def classifier(patterns: list[Row]) -> dict[str, float]:
    """Log odds by kind, votes and feature value, learnt from the labelers' likelihoods.

    ``patterns``: rows of kind, votes, features and n.
    """
    counts: Counter = Counter()
    for r in patterns:
        counts[r.kind, r.votes] += r.n
    truth = reliabilities(counts)
    real, other = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
    for r in patterns:
        p = truth[r.kind, r.votes]
        for key in (r.kind, *[f"{r.kind}:{k}:{v}" for k, v in enumerate((*r.votes[1:], *r.features))]):
            real[key] += r.n * p
            other[key] += r.n * (1 - p)
    return {key: math.log(real[key] / other[key]) - (math.log(real[key.split(":")[0]] / other[key.split(":")[0]]) if ":" in key else 0)
            for key in real}


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``spans`` (kind, start, stop, base) of every row, in order of kind and start.

    Places count code points; stops are exclusive.  ``base`` marks spans that
    pass their kind's check; the others were added by the classifier.  Null
    and empty texts have none.  Repeated rows give repeated results.
    """
    found = write_once(candidates(docs, id_col, text_col), "personal-data")
    span = F.explode("spans").alias("s")
    patterns = (found.select(span).groupBy("s.kind", "s.votes", "s.features").agg(F.count("*").alias("n")).collect())
    odds = classifier(patterns)
    kept = F.col("spans")
    if odds:
        weights = F.create_map(*[F.lit(x) for pair in odds.items() for x in pair])

        def chance(s: Column) -> Column:
            keys = F.concat(F.slice(F.split(s["votes"], ""), 2, LABELERS - 1), s["features"])
            named = F.transform(keys, lambda v, k: F.concat_ws(":", s["kind"], k.cast("string"), v))
            total = F.aggregate(named, F.lit(0.0), lambda t, key: t + F.coalesce(F.try_element_at(weights, key), F.lit(0.0)))
            return F.lit(1.0) / (1 + F.exp(-(total + F.try_element_at(weights, s["kind"]))))

        kept = F.filter(kept, lambda s: s["base"] | (chance(s) >= ACCEPT))
    return found.select(id_col, F.transform(kept, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["base"].alias("base"))).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:stop`` of spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

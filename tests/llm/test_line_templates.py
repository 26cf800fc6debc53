"""Recurring lines with variable fields."""

import random

import pytest

from pricelake.llm import line_templates as t


def test_lines_of_one_form_share_a_template():
    lines = [b"user anna logged in from <*> at noon today ok".split(), b"user bert logged in from <*> at noon today ok".split(),
             b"the cat sat on a mat near our old door".split()]
    assert t.templates(lines) == [0, 0, 2]


def test_a_line_is_parsed_to_a_fixed_depth():
    (_, leaf, line, *_), (_, leaf2, line2, *_) = t.parse(b"Page 12 of 30 shown\n\nPage 7 of 9 shown")
    assert leaf == leaf2 and line == line2


def test_recurring_lines_stay_in_the_first_document_only(spark):
    names = "anna bert carl dora emil fred gina hans".split()
    note = "This page was printed for {} on day {} of our year"
    docs = [(k, f"Story {name} begins alone and is long enough to lead {name * 3}\n{note.format(name, k)}\n\nEnd of {name}")
            for k, name in enumerate(names)]
    copies = [(100 + k, "One story told in many copies, word for word\nwith a second line") for k in range(10)]
    odd = [(200, None), (201, ""), (202, " \n "), (None, note.format("nobody", 5))]
    table = spark.createDataFrame([(*r, "x") for r in docs + copies + odd], "doc_id long, text string, line string")
    found = {r.doc_id: r for r in t.drop_recurring_lines(table).collect()}
    texts = dict(docs + copies + odd)
    assert len(found) == len(texts)
    assert found[0].text == texts[0] and found[0].n_dropped == 0
    for k in range(1, 8):
        lines = texts[k].split("\n")
        assert (found[k].text, found[k].n_lines, found[k].n_dropped) == ("\n".join(lines[:1] + lines[2:]), 3, 1)
    assert all(found[k].text == texts[k] for k in texts if k is not None and k >= 100)
    assert found[None].text == "" and found[None].n_dropped == 1
    assert t.drop_recurring_lines(table.limit(0)).count() == 0


def plain_templates(lines):
    """Every line compared with every template."""
    known, found = {}, []
    for k, line in enumerate(lines):
        same = {j: sum(a == b for a, b in zip(words, line)) for j, words in known.items()}
        best = max(same, key=same.get, default=None)
        if best is not None and same[best] / len(line) >= t.AGREE:
            known[best] = [a if a == b else None for a, b in zip(known[best], line)]
        else:
            best, known[k] = k, line
        found.append(best)
    return found


def test_templates_are_those_of_a_full_comparison():
    rng = random.Random(5)
    for length in [*range(1, 16), 20, 31, 50]:
        forms = [[b"%d" % rng.randrange(4) for _ in range(length)] for _ in range(6)]
        lines = [[w if rng.random() < 0.88 else b"%d" % rng.randrange(9) for w in rng.choice(forms)] for _ in range(150)]
        assert t.templates(lines) == plain_templates(lines)


@pytest.mark.parametrize("count", [8, 3000])
def test_lines_recur_alike_in_small_and_large_leaves(spark, count):
    name = lambda k: "".join(chr(97 + int(c)) for c in str(k))
    docs = [(k, f"Own opening line of document {name(k) * 9} which is long\nRead more about {name(k)} here") for k in range(count)]
    docs += [(5000 + k, f"Own other line {chr(97 + k) * 30}\nAll rights reserved.") for k in range(6)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n")[1:] for r in t.drop_recurring_lines(table).collect()}
    assert found[0] == ["Read more about a here"] and not any(found[k] for k in range(1, count))
    assert [len(found[5000 + k]) for k in range(6)] == [1, 0, 0, 0, 0, 0]


def test_notices_longer_than_the_text_recur(spark):
    notice = ["We and our partners keep small files on your device to remember what you chose when you came here last",
              "You may change your mind on every page and we will then forget all that these small files have told us"]
    docs = [(k, "\n".join([f"Short story {chr(97 + k) * 5}", *notice])) for k in range(8)]
    found = {r.doc_id: r.text for r in t.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {k: text if k == 0 else text.split("\n")[0] for k, text in docs}


def test_long_passages_recur_from_two_documents_on(spark):
    passage, short = (" ".join(f"{form}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(n)) for form, n in (("long", 50), ("short", 49)))
    docs = [(1, f"One story\n{passage}\n{short}"), (2, f"Another story\n{passage}\n{short}"), (3, "copied " * 60), (4, "copied " * 60)]
    docs += [(k, f"Figures {chr(97 + k)}\n" + " ".join(str(k * 100 + j) for j in range(60))) for k in (5, 6)]
    found = {r.doc_id: r.text for r in t.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {**dict(docs), 2: f"Another story\n{short}"}

"""Packed sequences: exact round trip, and as few bins as a search over all packings."""

import functools
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from pricelake.llm import sequence_packing as p

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder with the vocabulary")

ODD = ["", " ", None, "It's <|endoftext|> here", "a<|startoftext|>b", "I'D've won't", "ΟΔΟΣ Σ", "é café x y", "中文 字",
       "tab\x0bvt\x0cff\r\n", "\x1cfs\x1f us\x85nel", "́alone", "x" * 5000, "3.14159 ½ ²", "é\x00nul", "don't’s ''s", "ǅ İ ß"]


@needs_vocabulary
def test_words_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    whole, known = Tokenizer.from_file(TOKENIZER), p.WordIds(TOKENIZER)
    rng = random.Random(0)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("abXY'st.,-!9 \n$<|>é", k=200)) for _ in range(200)]
    texts += ["".join(rng.choices([chr(c) for c in range(1, 0x260)] + ["'s", "'ll", "é", "ß", "a", "b"], k=200)) for _ in range(300)]
    texts += [" ".join("".join(rng.choices("aBéÖªſİŉʼnǅz", k=4)) + rng.choice(["", ".", ",!?", "²", "$%'"]) for _ in range(20)) for _ in range(100)]
    for text in texts:
        found = b"".join(known[w] for w in text.encode().split())
        assert np.frombuffer(found, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


@needs_vocabulary
def test_sequences_hold_every_document_once(spark):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choices(["copper", "Zinc", "prices", "rose", "sharply,"], k=rng.choice([3, 3, 3, 20, 90, 400]))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(6)
    ids, found = defaultdict(list), p.packed_sequences(docs, TOKENIZER, 64).collect()
    for row in found:
        tokens = np.frombuffer(row.ids, "<u4").tolist()
        assert len(tokens) <= 64
        borders = [d.offset for d in row.documents] + [len(tokens)]
        assert borders[0] == 0 and borders == sorted(set(borders))
        for d, a, b in zip(row.documents, borders, borders[1:]):
            ids[d.id].append(tokens[a:b])
    whole = Tokenizer.from_file(TOKENIZER)
    for k, text in enumerate(texts):
        expected = whole.encode(text or "", add_special_tokens=False).ids + [0]
        if len(expected) > 64:   # pieces of one document may lie in any order
            cut = [expected[a:a + 64] for a in range(0, len(expected), 64)]
            assert sorted(ids[k]) == sorted(cut)
        else:
            assert ids[k] == [expected]
    total = sum(map(len, (t for parts in ids.values() for t in parts)))
    assert len(found) <= 1.02 * total / 64 + 1
    assert p.packed_sequences(docs.limit(0), TOKENIZER, 64).count() == 0


def fewest(items, room):
    @functools.cache
    def search(left, free):
        if not left:
            return 0
        best = len(left) + 1
        for k, bin_ in enumerate(free):
            if bin_ >= left[0] and bin_ not in free[:k]:
                best = min(best, search(left[1:], tuple(sorted(free[:k] + (bin_ - left[0],) + free[k + 1:]))))
        return min(best, 1 + search(left[1:], tuple(sorted(free + (room - left[0],)))))
    return search(tuple(sorted(items, reverse=True)), ())


def test_plans_use_all_pieces_and_few_bins():
    rng = random.Random(9)
    over = 0
    for _ in range(60):
        items = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        plan = p.plan_bins({s: items.count(s) for s in items}, 20)
        used = [s for times, bin_ in plan for s, n in bin_.items() for _ in range(times * n)]
        assert sorted(used) == sorted(items) and all(sum(s * n for s, n in b.items()) <= 20 for _, b in plan)
        over += sum(times for times, _ in plan) - fewest(items, 20)
    assert over <= 1


def test_a_bin_is_filled_as_well_as_possible():
    rng = random.Random(2)
    for _ in range(100):
        left = {s: rng.randint(1, 4) for s in rng.sample(range(1, 30), 5)}
        room = rng.randint(0, 60)
        sums = {0}
        for s, n in left.items():
            sums = {t + k * s for t in sums for k in range(n + 1)}
        found = p.fullest(left, room)
        assert all(n <= left[s] for s, n in found.items())
        assert sum(s * n for s, n in found.items()) == max(t for t in sums if t <= room)

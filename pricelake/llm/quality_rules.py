"""Rule-based text quality: every rule once per document, kept as a bitmask ledger.

The ledger holds each document's measurements and one bit per failed rule.
Policies are named sets of rules; applying one, or finding out what a rule
costs, is a bitwise comparison over the ledger and never reads a text again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import keep_rows, map_texts

WINDOW = 5

# Bit i of ``failed`` belongs to rule i.  New rules are appended, never inserted.
RULES = (
    "few_words",          # fewer than 10 words
    "repeated_windows",   # over 20 % of the words lie in repeated 5-word windows
    "symbols",            # over one symbol in twenty characters
    "duplicate_lines",    # over 30 % of the lines with words repeat an earlier line
    "capitals",           # over 60 % of at least 50 ASCII letters are capitals
    "few_letters",        # under half of the characters are letters
    "long_words",         # over 40 characters a word on average
)

# Policies are versioned: a changed policy gets a new name, so stored verdicts stay explainable.
POLICIES = {
    "base-1": ("few_words", "repeated_windows"),
    "web-1": ("few_words", "repeated_windows", "symbols", "capitals", "few_letters", "long_words"),
    "strict-1": RULES,
}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_letters long, n_capitals long, failed long")

_BYTE = np.arange(256)
_STARTS = (_BYTE & 0xC0) != 0x80                       # bytes that begin a character
_SPACE = np.isin(_BYTE, list(b" \t\n\x0b\x0c\r"))
_SYMBOLS = np.isin(_BYTE, list(b"#*$%&|<>"))
_CAPITALS = (_BYTE >= 65) & (_BYTE <= 90)
_ASCII_LETTERS = _CAPITALS | ((_BYTE >= 97) & (_BYTE <= 122))
_LETTERS = _ASCII_LETTERS | (_BYTE >= 0xC0)            # any character beyond ASCII counts as a letter


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the list."""
    n = len(words)
    if n <= width:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, range(n)), np.int64, n)
    # Number the distinct windows exactly: append one word at a time, renumbering before a key could overflow.
    keys, largest = ids[:n - width + 1], n
    for k in range(1, width):
        if largest * n >= 2 ** 63:
            keys, largest = np.unique(keys, return_inverse=True)[1], n
        keys, largest = keys * n + ids[k:n - width + 1 + k], largest * n
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not twice.size:
        return 0
    hits = np.flatnonzero(np.isin(keys, twice))
    edges = np.bincount(hits, minlength=n + 1) - np.bincount(hits + width, minlength=n + 1)
    return int(np.count_nonzero(np.cumsum(edges) > 0))


def measure(text: bytes) -> tuple[int, ...]:
    """Measurements and failure bits of one text, in the order of ``MEASURES``."""
    words = text.split()
    n_words = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    total = lambda which: int(counts[which].sum())
    chars, symbols = total(_STARTS & ~_SPACE), total(_SYMBOLS)
    letters, ascii_letters, capitals = total(_LETTERS), total(_ASCII_LETTERS), total(_CAPITALS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    failures = (
        n_words < 10,
        100 * repeats > 20 * n_words,
        20 * symbols > chars,
        10 * dup_lines > 3 * len(lines),
        ascii_letters >= 50 and 10 * capitals > 6 * ascii_letters,
        2 * letters < chars,
        chars > 40 * n_words,
    )
    failed = sum(1 << i for i, f in enumerate(failures) if f)
    return n_words, chars, symbols, dup_lines, repeats, len(lines), letters, capitals, failed


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << RULES.index(r) for r in rules)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, measurements and ``failed``, the bits of failed rules.

    A null or empty text has no words: all counts are 0 and ``few_words``
    fails.  Repeated rows give repeated results; null ids are kept; other
    columns are not read.
    """
    return map_texts(docs, {id_col: id_col, "text": text_col}, measure, MEASURES)


def apply_policy(entries: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: no rule of the policy failed."""
    return entries.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0)


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents failing it, and those that only it rejects.

    Columns: rule, n_failed, n_only, n_kept_without (documents kept if the
    rule were dropped from the policy).  One aggregate over the ledger.
    """
    rules = POLICIES[policy]
    hit = F.col("failed").bitwiseAND(F.lit(mask(rules)))
    counts = entries.agg(
        F.count_if(hit == 0).alias("kept"),
        *[F.count_if(hit.bitwiseAND(F.lit(mask((r,)))) != 0).alias(f"failed_{r}") for r in rules],
        *[F.count_if(hit == mask((r,))).alias(f"only_{r}") for r in rules])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"failed_{r}").alias("n_failed"), F.col(f"only_{r}").alias("n_only"),
                 (F.col("kept") + F.col(f"only_{r}")).alias("n_kept_without")) for r in rules])))


def keep_good(docs: DataFrame, policy: str = "web-1", text_col: str = "text") -> DataFrame:
    """The documents that pass a policy, all columns untouched."""
    bits = mask(POLICIES[policy])
    return keep_rows(docs, text_col, lambda texts: [not failed & bits for *_, failed in map(measure, texts)])

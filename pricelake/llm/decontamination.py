"""Benchmark items inside documents, by pigeonhole edit matching.

A passage that differs from an item of n words in at most e words (inserted,
deleted or replaced) still holds one of any e + 1 pieces of the item
unchanged.  One automaton finds the exact pieces of all items in a single
scan of each text; the surroundings of each hit are then verified with Myers'
bit-parallel edit distance over words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import as_bytes

MIN_WORDS = 5                 # shorter items are everyday phrases, not evidence of a leak
SIMILARITY = 0.8              # share of an item's words that an edited copy keeps at least
BLOCK_BYTES = 16 * 2 ** 20    # item text that one scan of the documents looks for

# ASCII letters and digits, and all bytes of other characters, belong to words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# No-break space, Latin-1 signs, dashes, quotes and CJK punctuation separate words as well.
_OTHER_SIGNS = re.compile("[ -©«-´¶-¹»-¿ -⁯　-〿]+")


def normalise(text: bytes) -> str:
    """Lower-case words, one space before and after each."""
    lowered = text.decode("utf-8", "replace").lower()
    if not lowered.isascii():
        lowered = _OTHER_SIGNS.sub(" ", lowered)
    return f" {b' '.join(lowered.encode('utf-8', 'replace').translate(_WORD_BYTES).split()).decode()} "


def nearest(masks: dict[str, int], length: int, words: list[str]) -> tuple[int, int]:
    """Smallest edit distance of a pattern to any run of ``words``, and where that run ends.

    Myers' algorithm: ``masks`` has, for each word of the pattern, the bits of
    its places; vertical differences of one column live in two integers.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score = full, 0, length
    best, end = length, 0
    for i, word in enumerate(words):
        same = masks.get(word, 0)
        vertical = same | minus
        horizontal = (((same & plus) + plus) ^ plus) | same
        up = minus | ~(horizontal | plus)
        down = plus & horizontal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1, down << 1
        plus = (down | ~(vertical | up)) & full
        minus = up & vertical & full
        if score < best:
            best, end = score, i + 1
    return best, end


class Matcher:
    """Finds edited copies of a set of items in texts."""

    def __init__(self, items: list[tuple[object, bytes]], similarity: float = SIMILARITY):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for key, text in items:
            words = normalise(text).split()
            n = len(words)
            if n < MIN_WORDS:
                continue
            budget = int(n * (1 - similarity) + 1e-9)
            cuts = [n * k // (budget + 1) for k in range(budget + 2)]
            for lo, hi in zip(cuts, cuts[1:]):
                pieces[f" {' '.join(words[lo:hi])} "].append((len(self.items), lo))
            masks: dict[str, int] = defaultdict(int)
            for i, word in enumerate(words):
                masks[word] |= 1 << i
            self.items.append((key, n, budget, dict(masks)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: bytes) -> list[tuple[object, int, int, int]]:
        """(item, distance, words in the item, word of the text at which the match ends), best match per item."""
        if not self.items or not text:
            return []
        padded = normalise(text)
        windows: dict[int, list[list[int]]] = defaultdict(list)
        word, at = 0, 0
        for end, (size, places) in self.automaton.iter(padded):
            start = end - size + 1
            word += padded.count(" ", at, start) if start >= at else -padded.count(" ", start, at)
            at = start
            for item, offset in places:
                _, n, budget, _ = self.items[item]
                lo, hi = max(0, word - offset - budget), word - offset + n + budget
                spans = windows[item]
                if spans and spans[-1][0] <= lo <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], hi)
                else:
                    spans.append([lo, hi])
        if not windows:
            return []
        words = padded.split()
        found = []
        for item, spans in windows.items():
            key, n, budget, masks = self.items[item]
            distance, end = min((distance, lo + end) for lo, hi in spans
                                for distance, end in [nearest(masks, n, words[lo:hi])])
            if distance <= budget:
                found.append((key, distance, n, end))
        return found


def _item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, bytes]]]:
    """The items, in blocks of about ``BLOCK_BYTES`` of text; each is small enough for every task."""
    items = items.select(F.col(item_col).alias("item"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()]


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold an edited copy of an item: one row per document row and item.

    Columns: the document's id, ``item_id``, ``distance`` (edited words),
    ``n_item_words`` and ``end_word`` (words of the document up to the end of
    the best match).  Case and punctuation don't count.  Null and empty texts
    match nothing; nor do items under five words.  Repeated document rows
    give repeated results; repeated items give one row each.
    """
    docs = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    kind = items.schema[item_col].dataType
    schema = (f"`{id_col}` {docs.schema[0].dataType.simpleString()}, item_id {kind.simpleString()}, "
              "distance long, n_item_words long, end_word long")
    names = [id_col, "item_id", "distance", "n_item_words", "end_word"]

    def search(block: list[tuple[object, bytes]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block, similarity)
            for batch in batches:
                found = [(row, *match) for row, text in enumerate(as_bytes(batch.column(1))) for match in matcher.find(text)]
                if found:
                    rows, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, columns)], names)

        return docs.mapInArrow(run, schema)

    results = [search(block) for block in _item_blocks(items, item_col, item_text_col)]
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no edited copy of any item, all columns untouched."""
    for block in _item_blocks(items, item_col, item_text_col):
        docs = _without(docs, text_col, block, similarity)
    return docs


def _without(docs: DataFrame, text_col: str, block: list[tuple[object, bytes]], similarity: float) -> DataFrame:
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(block, similarity)
        for batch in batches:
            yield batch.filter(pa.array([not matcher.find(text) for text in as_bytes(batch.column(place))], type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

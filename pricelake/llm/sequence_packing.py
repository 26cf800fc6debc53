"""Packing tokenised documents into training sequences of fixed length, with minimum bin slack.

Documents become token ids; only those longer than a sequence are cut.  How
many pieces there are of each length is all that packing depends on, so the
bins are planned on this histogram: the longest piece left starts a bin, and a
subset-sum bitset over the lengths left finds what fills the rest best.  That
combination is then taken as often as the histogram allows.  Pieces find their
bins by their number among those of equal length.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.common import as_bytes, write_once

LENGTH = 2048              # tokens of a sequence
END = 0                    # id that ends every document
KEPT_WORDS = 300_000       # words, and parts of words, whose ids a Python worker remembers
_NUMBER_BITS = 40          # room for the pieces of one length

# Printable text up to Latin Extended-B, and how the vocabulary splits it between white space once it is in lower case.
_LATIN = re.compile(r"[!-~¡-¬®-ɏ]+")
_NUMERALS = "²³¹¼½¾"
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_{_NUMERALS}]+|[\d{_NUMERALS}]|(?:(?![{_NUMERALS}])[\W_])+")

# The vocabulary spells every byte as one visible character: these stand for themselves, the others follow from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLING = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of texts between ASCII white space.

    The vocabulary never joins text across white space, so the ids of a
    document are those of its words in a row.  Letters and punctuation of a
    word are looked up apart, which leaves few new ones to split into tokens.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        body = text.rstrip(".,;:!?$%*")
        letters = body.lower()
        if letters.isalpha() and max(letters) <= "ɏ":   # most words need no pattern
            found = self.parts.get(letters) or self.of_part(letters)
            if len(body) < len(text):
                marks = text[len(body):]
                found += self.parts.get(marks) or self.of_part(marks)
        elif _LATIN.fullmatch(text) and not ("<" in text and any(s in text for s in self.special)):
            found = b"".join([self.parts.get(part) or self.of_part(part) for part in _PARTS.findall(text.lower())])
        else:
            found = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) < KEPT_WORDS and len(word) < 64:
            self[word] = found
        return found

    def of_part(self, part: str) -> bytes:
        spelled = part.encode().decode("latin-1").translate(_SPELLING)
        found = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        if len(self.parts) < KEPT_WORDS and len(part) < 64:
            self.parts[part] = found
        return found


def tokenize(docs: DataFrame, tokenizer: str, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``length`` tokens: id, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit numbers).

    ``tokenizer`` is the path of a word-based vocabulary file that every
    executor can read.  A null text is empty, so it is a single end token.
    ``task`` and ``nth`` number the pieces of each length within a task; they
    are fixed only once the result is written.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, seen = WordIds(tokenizer), TaskContext.get().partitionId(), [0] * (length + 1)
        end = array("I", [END]).tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for place, text in enumerate(as_bytes(batch.column(1))):
                ids = b"".join([known[word] for word in text.split()]) + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    size = len(part) // 4
                    rows.append((place, piece, at // 4, size, part, seen[size]))
                    seen[size] += 1
            place, piece, start, size, part, nth = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(place, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(part, pa.binary()), pa.array([task] * len(rows), pa.int32()),
                 pa.array(nth, pa.int64())], [id_col, "piece", "start", "length", "ids", "task", "nth"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start long, length long, ids binary, task int, nth long")


def fullest(left: dict[int, int], room: int) -> dict[int, int]:
    """The combination of lengths, each at most as often as ``left`` has it, that fills ``room`` best.

    Bit k of ``sums`` tells whether some combination adds up to k.  Counts are
    added in powers of two.  Longer lengths come first, which leaves the short
    ones for later bins.
    """
    sums, steps, wanted = 1, [], (1 << room + 1) - 1
    for size in sorted((s for s in left if s <= room), reverse=True):
        most, some = min(left[size], room // size), 1
        while most:
            some = min(some, most)
            steps.append((size, some, sums))
            sums |= sums << size * some & wanted
            most, some = most - some, 2 * some
        if sums >> room:
            break
    total, found = sums.bit_length() - 1, {}
    for size, some, before in reversed(steps):
        if not before >> total & 1:
            found[size] = found.get(size, 0) + some
            total -= size * some
    return found


def plan_bins(histogram: dict[int, int], length: int = LENGTH) -> list[tuple[int, dict[int, int]]]:
    """Bins for all pieces of the histogram: how often each combination of lengths is used.

    A combination stays the best one until a length runs out, so it is used
    as often as it fits; the work depends on ``length``, not on the pieces.
    """
    left, plan = dict(histogram), []
    while left:
        longest = max(left)
        left[longest] -= 1
        bin_ = fullest({s: n for s, n in left.items() if n}, length - longest)
        left[longest] += 1
        bin_[longest] = bin_.get(longest, 0) + 1
        times = min(left[size] // n for size, n in bin_.items())
        for size, n in bin_.items():
            left[size] -= times * n
            if not left[size]:
                del left[size]
        plan.append((times, bin_))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """For each run of equal pieces: its key (length and first number), first bin, pieces a bin, and offset in the bin."""
    rows, first_bin, used = [], 0, {}
    for times, bin_ in plan:
        offset = 0
        for size, n in bin_.items():
            number = used.get(size, 0)
            rows.append(((size << _NUMBER_BITS) + number, first_bin, n, offset))
            used[size] = number + times * n
            offset += n * size
        first_bin += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4).T


def place(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Written pieces with ``sequence_id`` and ``offset`` in place of ``task`` and ``nth``.

    Only the histogram of lengths reaches the driver.
    """
    sizes = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    plan = plan_bins({r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}, length)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    own = [c for c in pieces.columns if c not in ("task", "nth")]
    numbered = pieces.join(before, ["task", "length"]).select(*own, (F.col("nth") + F.col("_before")).alias("_number"))
    keys, first_bins, per_bin, offsets = _places(plan)
    size_at = own.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (np.asarray(batch.column(k)) for k in (size_at, len(own)))
            key = (size << _NUMBER_BITS) + number
            at = np.searchsorted(keys, key, side="right") - 1
            bins, nth = np.divmod(key - keys[at], per_bin[at])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(first_bins[at] + bins), pa.array(offsets[at] + nth * size)],
                                             [*own, "sequence_id", "offset"])

    schema = numbered.drop("_number").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(run, schema)


def packed_sequences(docs: DataFrame, tokenizer: str, length: int = LENGTH, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The training sequences: ``sequence_id``, ``ids`` (little-endian 32-bit numbers) and ``documents``.

    ``documents`` lists id and offset of each piece, so attention can stop at
    its borders.
    """
    placed = place(write_once(tokenize(docs, tokenizer, length, id_col, text_col), "pieces"), length)
    parts = F.array_sort(F.collect_list(F.struct("offset", "piece", F.col(id_col).alias("id"), "ids")))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"),
                    F.transform("parts", lambda p: F.struct(p["id"].alias("id"), p["offset"].alias("offset"))).alias("documents")))

"""Text quality by nearest-neighbour voting among labelled documents.

Documents become vectors of hashed character n-grams and word repeats,
weighted by rarity and reduced to a few latent dimensions (a truncated SVD of
the labelled sample).  The labelled vectors go to every task; each document
is compared with all of them, block by block, and the labels of its nearest
ones vote with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import as_bytes
from pricelake.llm.text_vectors import held_out, labelled_vectors, ngram_counts

SAMPLE = 4000        # labelled documents that vote, at most
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 8        # votes weigh similarity to this power
BITS = 10
THRESHOLD = 0.3


def terms(text: bytes) -> np.ndarray:
    """Square roots of term shares: hashed 3-grams, then words that repeat the one before."""
    words = text.split()
    grams = ngram_counts(text, 3, BITS)
    repeats = sum(map(eq, words, words[1:]))
    return np.sqrt(np.r_[grams / max(1, grams.sum()), repeats / max(1, len(words))])


class Voters:
    """Latent vectors and labels of the labelled sample."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        self.base = float(labels.mean())
        self.rarity = np.log1p(len(vectors) / (1 + (vectors > 0).sum(0))).astype(np.float32)
        weighted = vectors * self.rarity
        self.mean = weighted.mean(0)
        _, axes = np.linalg.eigh(np.cov((weighted - self.mean).T))
        self.axes = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
        self.labels = labels.astype(np.float32)
        self.latent = self.project(vectors)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Latent vectors of length 1 (or 0)."""
        latent = (vectors * self.rarity - self.mean) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Share of the neighbours' votes for label 1; the sample's share if none is similar."""
        near = self.project(vectors) @ self.latent.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(near, best, 1), 0, 1) ** SHARPNESS
        total = weight.sum(1)
        return np.where(total > 1e-6, (weight * self.labels[best]).sum(1) / np.maximum(total, 1e-6), self.base)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """Id, ``held_out``, ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` of every row.

    Only labelled documents that are not held out vote, at most ``sample`` of
    them.  Texts without any term (null, empty) get the sample's share of
    label 1.  Without any label every score is 0.5.  Repeated rows are scored
    alike; ids and other columns never enter a score.
    """
    docs = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    known = labels.where(~held_out(F.col(id_col))).select(id_col, label_col)
    vectors, names = labelled_vectors(docs, known, sample, terms)
    voters = Voters(vectors, names.astype(float)) if len(vectors) > 1 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores = as_bytes(batch.column(1)), [np.empty(0)]
            for k in range(0, len(texts), 256):
                block = np.stack([terms(t) for t in texts[k:k + 256]]).astype(np.float32)
                votes = voters.vote(block) if voters else np.full(len(block), 0.5)
                if voters:
                    votes[~block.any(1)] = voters.base
                scores.append(votes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores).astype(float))], [id_col, "score"])

    scored = docs.mapInArrow(run, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, score double")
    return scored.select(id_col, F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

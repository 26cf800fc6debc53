"""Language identification: averaged subword embeddings and a linear softmax.

Each hashed subword has an embedding; a text is the average of its subwords'
embeddings, and a linear layer with softmax names the language.  Both are
trained together by stochastic gradient descent.  A temperature fitted on
rows kept back from training makes the scores honest probabilities, and a
threshold from the same rows marks predictions that are too unsure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import as_bytes
from pricelake.llm.text_vectors import held_out, labelled_vectors, ngram_counts

SAMPLE = 6000        # labelled documents to learn from, at most
BITS = 11
WIDTH = 16           # of the embeddings
EPOCHS = 30
UNKNOWN = "und"
PRECISION = 0.99     # of accepted predictions, on the rows kept back

_NOT_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: bytes) -> np.ndarray:
    """Shares of the hashed 2-, 3- and 4-grams of the lower-case letters, word ends included."""
    lowered = text if text.isascii() else text.decode("utf-8", "replace").lower().encode()
    spaced = b" " + b" ".join(lowered.lower().translate(_NOT_LETTERS).split()) + b" "
    counts = sum(ngram_counts(spaced, n, BITS) for n in (2, 3, 4))
    return (counts / max(1, counts.sum())).astype(np.float32)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


class LanguageModel:
    def __init__(self, vectors: np.ndarray, labels: np.ndarray, seed: int = 5):
        self.names, targets = np.unique(labels, return_inverse=True)
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(vectors))
        kept_back = order[:len(order) // 5]
        train = order[len(order) // 5:]
        self.scale = 1 / np.maximum(vectors[train].std(0), 1e-4)
        self.embeddings = rng.normal(0, 0.05, (vectors.shape[1], WIDTH)).astype(np.float32)
        self.weights = rng.normal(0, 0.05, (WIDTH, len(self.names))).astype(np.float32)
        self.bias = np.zeros(len(self.names), np.float32)
        self.temperature, self.threshold = 1.0, 0.0
        self._descend(vectors[train], targets[train], rng)
        if len(kept_back):
            self._calibrate(vectors[kept_back], targets[kept_back])

    def _descend(self, vectors: np.ndarray, targets: np.ndarray, rng: np.random.Generator, batch: int = 32) -> None:
        goal = np.eye(len(self.names), dtype=np.float32)[targets]
        for epoch in range(EPOCHS):
            rate = 0.1 * (1 - epoch / EPOCHS)
            order = rng.permutation(len(vectors))
            for k in range(0, len(order), batch):
                rows = order[k:k + batch]
                x = self._inputs(vectors[rows])
                mean = x @ self.embeddings
                error = (self._softmax(mean @ self.weights + self.bias) - goal[rows]) / len(rows)
                back = error @ self.weights.T
                self.weights -= rate * mean.T @ error
                self.bias -= rate * error.sum(0)
                self.embeddings -= rate * x.T @ back

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        """Subword shares in units of their spread, so that rare subwords learn as fast as common ones."""
        return (vectors * self.scale / np.sqrt(vectors.shape[1])).astype(np.float32)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return self._inputs(vectors) @ self.embeddings @ self.weights + self.bias

    def _calibrate(self, vectors: np.ndarray, targets: np.ndarray) -> None:
        logits = self._logits(vectors)
        loss = lambda t: -np.log(self._softmax(logits / t)[np.arange(len(targets)), targets] + 1e-12).mean()
        self.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        chances = self._softmax(logits / self.temperature)
        best = chances.max(1)
        order = np.argsort(-best)
        precision = np.cumsum(chances.argmax(1)[order] == targets[order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(precision >= PRECISION)
        self.threshold = float(best[order][enough[-1]]) if enough.size else 1.0

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Names and probabilities of the likeliest languages."""
        chances = self._softmax(self._logits(vectors) / self.temperature)
        return self.names[chances.argmax(1)], chances.max(1)


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       sample: int = SAMPLE) -> DataFrame:
    """Id, ``held_out``, ``lang_pred``, ``score`` (0 to 1) and ``accepted`` of every row.

    The model learns from at most ``sample`` rows that have a language and
    are not held out.  ``lang_pred`` is always one of the learned languages,
    or ``und`` with score 0 for a text that is null, empty or without any
    letter, and for all texts if no row has a language.  ``accepted`` is false
    where the score is below the calibrated threshold.
    """
    known = docs.where(~held_out(F.col(id_col)) & F.col(text_col).isNotNull()).select(id_col, lang_col)
    vectors, labels = labelled_vectors(docs.select(id_col, text_col), known, sample, subwords)
    model = LanguageModel(vectors, labels) if len(vectors) else None
    docs = docs.select(F.col(id_col), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, texts = [], [], as_bytes(batch.column(1))
            for k in range(0, len(texts), 256):
                block = texts[k:k + 256]
                readable = np.array([model is not None and has_letter(t) for t in block])
                found, chance = np.full(len(block), UNKNOWN, object), np.zeros(len(block))
                if readable.any():
                    found[readable], chance[readable] = model.predict(np.stack([subwords(t) for t, r in zip(block, readable) if r]))
                names += found.tolist()
                scores += chance.tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [id_col, "lang_pred", "score"])

    threshold = model.threshold if model else 1.0
    found = docs.mapInArrow(run, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, lang_pred string, score double")
    return found.select(id_col, F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"), "lang_pred", "score",
                        ((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= threshold)).alias("accepted"))

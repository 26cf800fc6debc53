"""Ready-made jobs over small folders of tables with odd rows."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pricelake.llm import jobs

WORDS = "copper zinc lead price rose fell sharply today".split()
TEXTS = [None, "", "copper", "copper", *(" ".join(WORDS[(k + j * j) % 8] for j in range(30 + k)) for k in range(60)), "zinc " * 5000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    save([(k, t, "web", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, source string, length int", "documents")
    save([(1, "zinc price fell"), (2, None)], "item_id long, text string", "benchmark")
    rng = np.random.default_rng(0)
    rows = [(k, rng.normal(0, 0.2, 16).tolist(), None if k % 7 == 0 else k % 3) for k in range(400)] + [(900, None, 1), (901, [0.1] * 15 + [float("nan")], 1)]
    save(rows, "vec_id long, embedding array<float>, label int", "embeddings")
    return path


def test_vector_codes_add_up_by_label(spark, folder):
    rows, labels, sums = jobs.compressed_vectors(spark, folder).collect(), {}, defaultdict(int)
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    for r in rows:
        sums[labels[r.vec_id]] += r.error
    assert sorted(r.vec_id for r in rows) == list(range(400))
    assert all(r.label_error == sums[labels[r.vec_id]] and len(r.code) == 8 for r in rows)
    assert len({r.codebooks_sha256 for r in rows}) == 1 and len(rows[0].codebooks_sha256) == 64


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_packed_pieces_cover_documents_and_sequences(spark, folder):
    from tokenizers import Tokenizer

    rows = jobs.packed_pieces(spark, folder).collect()
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(TEXTS):
        ids = np.array(vocabulary.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        cut = [ids[a:a + 2048] for a in range(0, len(ids), 2048)]
        assert sorted(pieces[k]) == [(n, 2048 * n, len(part), zlib.crc32(part.tobytes())) for n, part in enumerate(cut)]
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert len(sequences) == -(-sum(r.length for r in rows) // 2048)


def test_resampled_documents_are_all_returned(spark, folder):
    rows = jobs.resampled_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, 1 + 5 * 61 // 100))
    assert [r.n_features for r in sorted(rows)[:4]] == [0, 0, 1, 1]

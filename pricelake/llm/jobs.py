"""Ready-made corpus jobs: each reads a data folder and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import (decontamination, html_extraction, importance_resampling, language_id, line_templates, personal_data,
                           quality_classifier, quality_rules, sequence_packing, sharding, simhash_dedup, source_mixing, vector_codes)
from pricelake.llm.common import read, write_once

SHARDS = 8


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or edited, with the distance."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with the default source weights takes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("words"))
    mixed = source_mixing.mix(sized, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies", "source")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    entries = quality_rules.apply_policy(quality_rules.ledger(read(spark, data_dir, "documents")), "web-1")
    base = quality_rules.mask(quality_rules.POLICIES["base-1"])
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (F.col("failed").bitwiseAND(F.lit(base)) != 0).alias("base_failed"), "kept", "failed")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in eight shuffled shards of equal count, read back from the written files."""
    written = sharding.write_shards(read(spark, data_dir, "documents"), SHARDS)
    return written.select("doc_id", (sharding.text_bytes(F.col("text")) + 1).alias("size"),
                          sharding.text_crc32(F.col("text")).alias("text_crc32"), F.lit("rows").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    return quality_classifier.score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from those with a known one that are not held out."""
    return language_id.identify_languages(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return html_extraction.extract_main_text(read(spark, data_dir, "pages"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as a code of four bytes, with its error and that of its label."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.train(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = write_once(vector_codes.encode(vectors, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(vector_codes.fingerprint(books)).alias("codebooks_sha256")))


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where the pieces of every document lie in training sequences of 2,048 tokens.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = sequence_packing.tokenize(read(spark, data_dir, "documents"), tokenizer)
    narrow = write_once(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), "piece-lengths")
    return sequence_packing.place(narrow)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document towards the benchmark texts, and the rank of the drawn twentieth."""
    return importance_resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))

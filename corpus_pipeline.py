"""From raw documents to training shards, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last keep the columns of ``documents``.  ``run`` writes each stage's result as
Parquet below the shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm import decontamination, quality_rules, sharding, simhash_dedup, source_mixing
from pricelake.llm.common import read, write_once

SHARDS = 8


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every rule of the web policy."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in their target weights; a document may come up to three times."""
    return source_mixing.mixed_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shuffled training shards, with each document's shard and slot."""
    return sharding.write_shards(docs, SHARDS)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs

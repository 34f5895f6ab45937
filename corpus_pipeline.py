"""From raw documents to sharded training data, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result as a table in the shared checkpoint folder and reads it
back, so a lost executor never repeats an earlier stage; a table is deleted when
the next one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainline.llm import benchmark_index, mixing, quality_ratio, shards, simhash
from strainline.llm.queries import SHARDS
from strainline.sources.tables import read_table
from strainline.workspace import discard, staged


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trusted = quality_ratio.trusted_ids(read_table(spark, tables_dir, "labels"))
    return quality_ratio.good_texts(docs, trusted)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.first_of_groups(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return benchmark_index.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources do not fill the mix."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs)).select(*docs.columns)


def place_on_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the shard of each document."""
    return shards.assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_copy),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("source_mix", balance_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    kept = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        before, kept = kept, staged(stage(spark, kept, tables_dir), name)
        if number:
            discard(before)
    return kept

"""Corpus jobs over a tables folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.llm import (
    additive_model,
    benchmark_index,
    chat,
    main_text,
    mixing,
    quality_ratio,
    sentence_pieces,
    shards,
    simhash,
    source_divergence,
    toxicity,
    url_rules,
)
from strainline.sources.tables import read_table

#: Host, path and verdict of each URL rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SHARDS = [f"shard-{number:02d}" for number in range(64)]
MIN_SCORE = 0.3


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be crawled, and by which rule?"""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.url_verdicts(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like trusted text, and what do their basic counts say?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    trusted = quality_ratio.trusted_ids(read_table(spark, tables_dir, "labels"))
    return quality_ratio.quality_verdicts(docs, trusted).select("doc_id", "quality.*")


def id_remainder(divisor: int) -> Column:
    """The remainder of the id's checksum, which keeps some labels out of training; -1 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good is each document, by a model that has not seen a fifth of the labels?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(5) == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    model = additive_model.fit(docs, labels, "quality")
    return docs.select(
        "doc_id", held_out.alias("held_out"), additive_model.quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic is each document, and which clauses say so?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(4) == 2
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    model = toxicity.fit(docs, labels, "toxic")
    found = docs.select(
        "doc_id", "text", held_out.alias("held_out"), toxicity.toxic_clauses(F.col("text"), model.lexicon).alias("clauses")
    )
    return found.withColumn("score", model.score(F.col("text"), F.col("clauses"))).select(
        "doc_id", "held_out", "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"), "clauses"
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On which shard does each document belong?"""
    return shards.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items?"""
    index = benchmark_index.build_index(read_table(spark, tables_dir, "documents"))
    found = benchmark_index.search(index, read_table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What does the article on each page say?"""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mix in which no source outweighs the others by its mere size."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as training text, once for each of its speakers."""
    return chat.perspectives(read_table(spark, tables_dir, "conversations"))


def piece_ids(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """How many tokens does each document have, and does decoding give back what was encoded?

    ``model_file`` is a SentencePiece model; by default the 32k byte-pair model
    in the folder that the environment names in TOKENIZER_DIR.
    """
    model = sentence_pieces.read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", sentence_pieces.encode("text", model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(sentence_pieces.decode("ids", model), 256).alias("decoded_sha256"),
    )


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources of a language write unlike the others, and in which words does it show?"""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))

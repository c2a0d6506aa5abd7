"""Turns raw documents into sharded training data, one stage after the other.

Every stage takes the documents that the one before it kept and returns those that stay,
with the same columns; the last one adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm import decontamination, language_id, mixing, near_dedup, sharding
from parcelhouse.llm.scratch import Scratch, once
from parcelhouse.sources.tables import read_input

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without a language, and label the others with the one found."""
    model = language_id.fit_languages(docs)
    found = docs.withColumn("lang", once(language_id.identify(docs, model)))
    known = found.where((F.col("lang.lang") != language_id.UNDETERMINED) & (F.col("lang.score") >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang.lang"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 0.8 of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut benchmark passages out of texts, and drop texts that mostly consist of them."""
    clean = decontamination.decontaminate(docs, read_input(spark, base_dir, "benchmark"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights."""
    return mixing.sample_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the shard of each document, with shards of near equal bytes."""
    text = F.col("text")
    records = docs.select(sharding.record_size(text).alias("size"), sharding.record_slot(F.col("doc_id"), text).alias("slot"))
    slot_map = sharding.SlotMap(spark, Scratch(spark, "shards").path("slot_map")).rebalance(records)
    return sharding.shard_records(docs, slot_map)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``; each result is written first."""
    scratch = Scratch(spark, "corpus")
    docs = read_input(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, base_dir), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs

"""The corpus pipeline: from raw documents to shards for training.

Each stage takes the rows that the stage before it kept.  Its result is written
as Parquet in the shared workspace and read again by the next one, so a lost
executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm import decontamination, language_id, mixing, sharding, simhash_dedup
from txwatch.llm.common import broadcast_if_small, stored
from txwatch.sources.tables import load_input

#: Below this score a text fits no known language.
LEAST_LANGUAGE_SCORE = 0.1
#: Shorter benchmark passages do not show that a document leaks the benchmark.
LEAST_LEAK_WORDS = 8


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: those without letters (null and empty texts too), or that fit none of the labelled languages."""
    model = language_id.fit_documents(docs, ~language_id.held_out())
    found = docs.select(F.struct("*").alias("doc"), language_id.predicted_language(spark, F.col("text"), model).alias("found"))
    known = (F.col("found.lang") != language_id.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.filter(known).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the smallest id, null last.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    numbered = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "near-rows")
    keyed = numbered.select(F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row").alias("key"), "doc.text")
    groups = simhash_dedup.near_duplicates(keyed, simhash_dedup.SHINGLE_WORDS, simhash_dedup.MAX_DISTANCE, "key")
    dropped = stored(groups.filter("key.row != component_id.row").select("key.row"), "near-copies")
    return numbered.join(broadcast_if_small(dropped), "row", "left_anti").select("doc.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Items of a few words, such as "the", stand in clean documents too, so
    passages under ``LEAST_LEAK_WORDS`` words cost no document.  Null and empty
    texts hold no passage.
    """
    leaks = decontamination.leaked_passages(F.col("text"), load_input(spark, sf_dir, "benchmark"))
    found = docs.select(F.struct("*").alias("doc"), leaks.alias("leaks"))
    return found.filter(~F.exists("leaks", lambda p: p["end_word"] - p["start_word"] >= LEAST_LEAK_WORDS)).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document gives a row for each unbroken run of words taken."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.sharded(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = load_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Sharding by extendible hashing.

Documents fall into buckets by the first bits of their hash.  A bucket above
the byte limit is split on one more bit, and only such a bucket, so shards stay
close in size and a corpus that grows splits few of them.  The directory lists,
for every prefix of the deepest bucket's length, the shard that holds it.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.common import broadcast_if_small, stored
from txwatch.sources.tables import load_input

SHARD_BYTES = 16 << 20


def _prefix(hash_: Column, bits: int) -> Column:
    """The first bits of a 64-bit hash as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin(hash_), 64, "0"), 1, bits)


def directory(keys: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """The directory (``cell``, ``shard``, ``shard_bytes``) for rows of (``key``, ``bytes``), and a cell's bits.

    Each key's bytes must be within the limit.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    bits = min(64, max(0, ceil(log2(max(1, total) / limit))) + 4)
    while True:
        cells = stored(keys.groupBy(_prefix(F.col("key"), bits).alias("cell")).agg(F.sum("bytes").alias("bytes")), "shard-cells")
        if cells.filter(F.col("bytes") > limit).isEmpty():
            break
        bits += 2
    # Every bucket that holds a cell, from the whole table down; the first that fits is its shard.
    buckets = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "shard", F.expr("substring(cell, 1, depth)"))
    fitting = buckets.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes")).filter(F.col("shard_bytes") <= limit)
    first = buckets.join(fitting, "shard").groupBy("cell").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("first"))
    return stored(first.select("cell", "first.shard", "first.shard_bytes"), "shard-directory"), bits


def _key_bytes(keyed: DataFrame) -> DataFrame:
    return stored(keyed.groupBy("_key").agg(F.sum("text_bytes").alias("bytes"), F.count("*").alias("rows")), "shard-keys")


def sharded(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``shard`` (its hash prefix), ``shard_bytes`` and ``text_bytes`` to every document.

    The sum of a shard's UTF-8 text bytes is within the limit.  A document that
    alone exceeds it has a shard of its own, named by its whole hash.  Rows with
    the same id and text stay together if they fit in one shard, and are dealt
    out singly if not.  Null texts have no bytes.  Columns of these three names
    in the input are replaced.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col), F.lit("shard"))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "shard_bytes", "text_bytes"))).alias("_doc"),
                       key.alias("_key"), size.alias("text_bytes"))
    keys = _key_bytes(docs)
    crowded = keys.filter((F.col("bytes") > limit) & (F.col("rows") > 1)).select(F.col("_key").alias("_crowded"))
    if not crowded.isEmpty():
        # Only these rows need a number in their hash; all others keep their place whatever the order of rows.
        numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "shard-rows")
        single = F.when(F.col("_crowded").isNull(), F.col("_key")).otherwise(F.xxhash64("_key", "_row"))
        docs = numbered.join(broadcast_if_small(crowded), F.col("_key") == F.col("_crowded"), "left").withColumn(
            "_key", single).drop("_crowded", "_row")
        keys = _key_bytes(docs)
    keys = keys.withColumnRenamed("_key", "key")
    table, bits = directory(keys.filter(F.col("bytes") <= limit), limit)
    large = stored(keys.filter(F.col("bytes") > limit).select(
        F.lpad(F.bin("key"), 64, "0").alias("cell"), F.lpad(F.bin("key"), 64, "0").alias("shard"), F.col("bytes").alias("shard_bytes")), "shard-large")
    # A large document's entry is found by its whole hash, all others by the prefix.
    table = table.withColumn("cell", F.concat(F.lit("p"), "cell")).union(large.withColumn("cell", F.concat(F.lit("w"), "cell")))
    named = broadcast_if_small(large.select(F.col("shard").alias("_large")))
    found = docs.join(named, _prefix(F.col("_key"), 64) == F.col("_large"), "left")
    cell = F.when(F.col("_large").isNull(), F.concat(F.lit("p"), _prefix(F.col("_key"), bits))).otherwise(F.concat(F.lit("w"), "_large"))
    return found.withColumn("_cell", cell).join(broadcast_if_small(table.withColumnRenamed("cell", "_cell")), "_cell").select(
        "_doc.*", "text_bytes", "shard", "shard_bytes")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document of ``documents``."""
    return sharded(load_input(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

"""Fixity audit of archive replicas with Merkle trees.

The records of an archive file are hashed one by one.  Records that start in
the same stretch of the file form a leaf range; neighbouring ranges are hashed
together level by level, up to one root for each file.  Two replicas are
compared from the roots down, and only where hashes differ are the ranges below
looked at.  An intact file costs one comparison, and damage is traced to single
records.

A node hashes a bounded number of children in offset order, so no task ever
holds a whole file, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.llm.common import stored

#: Bytes of a file that a leaf range spans, and ranges under one node.
RANGE_BYTES = 1 << 18
FANOUT = 16


def record_digest(payload: Column) -> Column:
    """SHA-256 of a record's bytes; a null payload has a digest of its own."""
    return F.coalesce(F.sha2(payload.cast("binary"), 256), F.lit("null"))


def record_hashes(records: DataFrame, payload: str = "payload") -> DataFrame:
    """``file``, ``offset`` and ``digest`` of each record."""
    return records.select("file", "offset", record_digest(F.col(payload)).alias("digest"))


def merkle_levels(hashes: DataFrame, levels: int, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """All tree nodes: ``file``, ``level`` (0: leaf ranges), ``place`` in the level and ``digest``."""
    children = lambda *key: F.sha2(F.concat_ws("\n", F.transform(
        F.sort_array(F.collect_list(F.struct(*key, "digest"))), lambda c: F.concat_ws(":", c[key[0]], c["digest"]))), 256)
    level = hashes.withColumn("place", F.floor(F.col("offset") / range_bytes)).groupBy("file", "place").agg(
        children("offset").alias("digest"))
    nodes = level = level.select("file", F.lit(0).alias("level"), "place", "digest")
    for n in range(1, levels):
        level = level.withColumnRenamed("place", "below").withColumn("place", F.floor(F.col("below") / fanout)).groupBy(
            "file", "place").agg(children("below").alias("digest")).select("file", F.lit(n).alias("level"), "place", "digest")
        nodes = nodes.union(level)
    return nodes


def _differing(first: DataFrame, second: DataFrame, *key: str) -> DataFrame:
    """Keys whose digests differ or that only one side has, with both digests."""
    a, b = first.select(*key, F.col("digest").alias("first_digest")), second.select(*key, F.col("digest").alias("second_digest"))
    return a.join(b, list(key), "full").filter(~F.col("first_digest").eqNullSafe(F.col("second_digest")))


def damaged_records(first: DataFrame, second: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """:func:`differing_records` of replicas that have ``file``, ``offset`` (in bytes) and ``payload``."""
    return differing_records(record_hashes(first), record_hashes(second), range_bytes, fanout)


def differing_records(first: DataFrame, second: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """The records in which two replicas differ: file, offset, both digests and ``damage``.

    Both sides have ``file``, ``offset`` (in bytes) and ``digest``.  ``damage``
    is ``changed``, ``missing`` (only the first has the record) or ``added``.
    Rows with a null file or offset can't be placed in a file and are left out.
    Records that repeat in one replica count once.  Two empty replicas agree.
    """
    sides = [stored(side.select("file", "offset", "digest").filter("file IS NOT NULL AND offset IS NOT NULL").distinct(), "fixity-records") for side in (first, second)]
    longest = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels, ranges = 1, longest // range_bytes + 1
    while ranges > 1:
        levels, ranges = levels + 1, -(-ranges // fanout)
    trees = [stored(merkle_levels(side, levels, range_bytes, fanout), "fixity-tree") for side in sides]
    suspect = None
    for level in reversed(range(levels)):
        nodes = [tree.filter(F.col("level") == level).select("file", "place", "digest") for tree in trees]
        if suspect is not None:
            # Only ranges under a node that differs are compared.
            above = suspect.select("file", F.col("place").alias("above"))
            nodes = [n.withColumn("above", F.floor(F.col("place") / fanout)).join(above, ["file", "above"], "left_semi") for n in nodes]
        suspect = stored(_differing(*nodes, "file", "place").select("file", "place"), "fixity-suspects")
    within = [side.withColumn("place", F.floor(F.col("offset") / range_bytes)).join(suspect, ["file", "place"], "left_semi") for side in sides]
    damage = F.when(F.col("second_digest").isNull(), "missing").when(F.col("first_digest").isNull(), "added").otherwise("changed")
    return _differing(*within, "file", "offset").withColumn("damage", damage)

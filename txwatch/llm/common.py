"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.sources.tables import workspace_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

#: Most rows of a few dozen bytes each that a broadcast may hold.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared workspace and return a scan of it.

    The files survive lost executors, and later steps read only the columns
    they need.  They stay in the workspace, like the session's checkpoints.
    """
    path = f"{workspace_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most ``rows`` rows.

    A larger one is returned as it is, so that Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")

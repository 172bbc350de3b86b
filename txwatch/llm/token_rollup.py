"""Token counts kept current by signed changes.

A rollup holds documents and tokens by source, language and tokenizer version.
Changes arrive in batches: a new document adds its counts, a removed one
subtracts them, and a revised one does both.  Only the sums of a batch are
stored, and totals are the sums of all batches, so no document is counted again.

A batch may be committed twice, after a failure or by two writers at once.  Each
attempt is one file in a folder of its own, so writers never touch each other's
files, and the first attempt of a batch is the one that counts.
"""

from __future__ import annotations

import base64
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.sources.tables import file_system

#: How the byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer")
_CHARS_AT_ONCE = 1 << 16


def text_parts(text: str) -> Iterator[str]:
    """A long text in parts that end where its split into pieces has an end too, so that counts add up exactly."""
    start = 0
    if len(text) > _CHARS_AT_ONCE:
        for piece in regex.finditer(SPLIT, text):
            # How white space is split depends on what follows it.
            if piece.end() - start >= _CHARS_AT_ONCE and not text[piece.end() - 1].isspace():
                yield text[start:piece.end()]
                start = piece.end()
    yield text[start:]


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Tokens of a text under a byte-level vocabulary file of ranks; null counts as empty.

    Very long texts are encoded part by part.
    """
    line = F.split(F.col("value"), " ")
    rows = spark.read.text(vocabulary).filter("value != ''").select(line[0], line[1].cast("int")).collect()
    shared = spark.sparkContext.broadcast({base64.b64decode(token): rank for token, rank in rows})

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tiktoken.Encoding("counts", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        for batch in texts:
            yield pa.array([sum(len(encoder.encode_ordinary(p)) for p in text_parts(t.as_py() or "")) for t in batch], pa.int64())

    return count(text)


def signed_changes(before: DataFrame, after: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of (source, lang, tokenizer, documents, tokens) that turn one state of the counts into the next.

    Both states have the id, the three keys and ``tokens``.
    """
    columns = (id_col, *KEYS, "tokens")
    both = before.select(*columns, F.lit(-1).alias("sign")).union(after.select(*columns, F.lit(1).alias("sign")))
    changed = both.groupBy(*columns).agg(F.sum("sign").alias("documents")).filter("documents != 0")
    return changed.select(*KEYS, "documents", (F.col("documents") * F.coalesce("tokens", F.lit(0))).alias("tokens"))


def commit_batch(changes: DataFrame, rollup: str, batch: str) -> None:
    """Add the sums of a batch of signed changes to the rollup folder.

    Committing a batch again has no effect, whatever its numbers.  Of two writers
    that commit the same batch at once, the one that began first wins.  A batch
    without changes is recorded too.
    """
    spark, started = changes.sparkSession, time.time_ns()
    if not _attempts(spark, rollup).filter(F.col("batch") == batch).isEmpty():
        return
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    mark = spark.range(1).select(*(F.lit(None).cast("string").alias(k) for k in KEYS), F.lit(0).cast("long").alias("documents"),
                                 F.lit(0).cast("long").alias("tokens"))
    attempt = uuid.uuid4().hex
    named = sums.union(mark).select(F.lit(batch).alias("batch"), F.lit(started).alias("started"), F.lit(attempt).alias("attempt"), "*")
    # One file: it appears as a whole or not at all.
    named.coalesce(1).write.parquet(f"{rollup}/{attempt}")


def _attempts(spark: SparkSession, rollup: str) -> DataFrame:
    """All rows of all attempts (none before the first commit)."""
    schema = "batch string, started long, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
    files, path = file_system(spark, rollup)
    if not files.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(rollup)


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches."""
    rows = _attempts(spark, rollup)
    first = rows.groupBy("batch").agg(F.min(F.struct("started", "attempt")).alias("first")).select("batch", "first.attempt")
    return (rows.join(first, ["batch", "attempt"]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents != 0 OR tokens != 0"))

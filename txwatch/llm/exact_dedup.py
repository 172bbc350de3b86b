"""Exact deduplication by exchanging Golomb-coded fingerprints.

Only short hashes travel between partitions at first:

1. Each partition gathers its documents in blocks and sorts each block's
   distinct fingerprints.  The fingerprint space is cut into ranges; the block
   sends each range's owner its part as one Golomb-Rice-coded message.
2. An owner decodes its messages and answers each with a bitmap of the
   fingerprints that another block holds too.
3. Blocks mark their documents.  Only marked ones (suspects) have their texts
   shuffled, where whole texts are compared byte by byte.

Fingerprints that collide cost a comparison, never a wrong match.  A text with
very many copies is sent once per block and combined on each task before the
text shuffle, so it never gathers in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from txwatch.llm.common import SPACES, broadcast_if_small, stored
from txwatch.sources.tables import load_input

FINGERPRINT_BITS = 44
BLOCK_ROWS = 1 << 16
HASHES_PER_OWNER = 1 << 23

_MESSAGES = "messages array<struct<owner:int,count:int,shift:int,quotients:binary,remainders:binary>>"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted integers by their gaps: (remainder bits, unary quotients, remainders)."""
    gaps = np.diff(values, prepend=0)
    shift = max(0, int(np.log2(max(1.0, float(gaps.mean())))))
    ends = np.cumsum((gaps >> shift) + 1) - 1
    unary = np.ones(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 0
    rest = (gaps[:, None] >> np.arange(shift)) & 1
    return shift, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(count: int, shift: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The sorted integers that golomb_encode coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)) == 0)[:count]
    gaps = (np.diff(ends, prepend=-1) - 1) << shift
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * shift).reshape(count, shift)
    return np.cumsum(gaps + bits.astype(np.int64) @ (1 << np.arange(shift)))


def _block(rows: pa.Table, owners: int, schema: pa.Schema) -> pa.RecordBatch:
    """One row: a block's documents in fingerprint order and its messages."""
    hashes = rows["fingerprint"].to_numpy()
    rows = rows.take(np.argsort(hashes, kind="stable")).combine_chunks()
    distinct, copies = np.unique(hashes, return_counts=True)
    owner = distinct // -(-(1 << FINGERPRINT_BITS) // owners)
    messages = []
    for o in np.unique(owner).tolist():
        part = distinct[owner == o]
        shift, quotients, remainders = golomb_encode(part)
        messages.append({"owner": o, "count": len(part), "shift": shift, "quotients": quotients,
                         "remainders": remainders})
    return pa.RecordBatch.from_pylist([{"messages": messages, "ids": rows["id"].to_pylist(),
                                        "digests": rows["digest"].to_pylist(), "copies": copies.tolist()}], schema)


def _encode(owners: int, schema: pa.Schema):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield _block(pa.Table.from_batches(held), owners, schema)
                held = []
        if any(b.num_rows for b in held):
            yield _block(pa.Table.from_batches(held), owners, schema)

    return encode


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For each message to one owner, the bitmap of its fingerprints that another message has too."""
    parts = [golomb_decode(*m) for m in zip(messages["count"], messages["shift"], messages["quotients"],
                                            messages["remainders"])]
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    shared = values[counts > 1]
    bitmaps = [np.packbits(np.isin(p, shared, assume_unique=True)).tobytes() for p in parts]
    return messages[["block", "owner", "count"]].assign(bitmap=bitmaps)


def _mark(schema: pa.Schema):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                answers = sorted(batch["answers"][row].as_py(), key=lambda a: a["owner"])
                shared = np.concatenate([np.unpackbits(np.frombuffer(a["bitmap"], np.uint8), count=a["count"])
                                         for a in answers]).astype(bool)
                copies = batch["copies"][row].values.to_numpy()
                suspect = pa.array(np.repeat(shared | (copies > 1), copies))
                yield pa.RecordBatch.from_arrays([batch["ids"][row].values, batch["digests"][row].values, suspect],
                                                 schema=schema)

    return mark


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; '' for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def marked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id``, ``digest`` (SHA-256 of the normalised text) and
    ``suspect``: whether another document has the same fingerprint."""
    text = normalised(F.col(text_col))
    keyed = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"),
                        F.shiftrightunsigned(F.xxhash64(text), 64 - FINGERPRINT_BITS).alias("fingerprint"))
    owners = 1 + docs.count() // HASHES_PER_OWNER
    shape = StructType.fromDDL(f"{_MESSAGES}, digests array<string>, copies array<int>")
    shape = StructType([*shape[:1], *StructType().add("ids", ArrayType(docs.schema[id_col].dataType)), *shape[1:]])
    blocks = stored(keyed.mapInArrow(_encode(owners, to_arrow_schema(shape)), shape)
                    .withColumn("block", F.monotonically_increasing_id()), "dedup-blocks")
    answers = (
        blocks.select("block", F.inline("messages")).groupBy("owner")
        .applyInPandas(_answer, "block long, owner int, count int, bitmap binary")
        .groupBy("block").agg(F.collect_list(F.struct("owner", "count", "bitmap")).alias("answers"))
    )
    marked = StructType([*keyed.schema[:2], *StructType.fromDDL("suspect boolean")])
    return (blocks.select("block", "ids", "digests", "copies").join(answers, "block")
            .mapInArrow(_mark(to_arrow_schema(marked)), marked))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal when their normalised forms are identical byte by byte; a
    null text counts as empty, so null, empty and missing texts are one group.
    The smallest id of a group stays (a null id only if the group has no
    other).  Returns the id column, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Repeated rows of one id are counted one by one, and only
    one of them is kept.  Other columns are not read.  An empty
    table gives an empty result.
    """
    marked = stored(marked_documents(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "dedup-marked")
    wanted = stored(marked.filter("suspect").select(F.col("id").alias("wanted")).distinct(), "dedup-suspects")
    # Compare whole texts: the grouping key is the text itself.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = (
        texts.join(broadcast_if_small(wanted), F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
        .groupBy(normalised(F.col("text")).alias("text")).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
    )
    # The row that stays: ids may repeat.
    first = marked.filter("suspect").groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("keep_row"))
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return marked.join(groups.join(first, "digest"), "digest", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"), F.col("digest").alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return duplicate_groups(load_input(spark, data_dir, "documents"))


#: The same groups by comparing all texts at once.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id = min(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') AS body FROM documents)
WINDOW same AS (PARTITION BY body)
"""

"""Near-duplicate detection: SimHash fingerprints linked through BK-trees.

A fingerprint's bit is set when more than half of the text's word shingles
have it set in their hashes, so texts that share most shingles differ in few
bits.  To find fingerprints within ``max_distance`` bits, the 64 bits are cut
into ``max_distance + 2`` blocks: two fingerprints that close agree on at
least two whole blocks, whichever bits differ.  Fingerprints that agree on two
blocks form a bucket.  Each bucket is searched through BK-trees, whose children
are keyed by their distance to the parent, so that a search follows only edges
within the radius.

Buckets of many fingerprints are cut into shards and each pair of shards is
searched in a task of its own: no bucket has to fit in one task, and no pair is
missed.  Buckets yield links to one member per cluster, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from txwatch.llm.common import stored
from txwatch.llm.components import connected_components
from txwatch.sources.tables import load_input

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_FINGERPRINTS = 4096
_HASHES_AT_ONCE = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words.

    Words are runs of non-space characters with A-Z in lower case.  A text of
    fewer words than a shingle is hashed as a whole.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(starts), _HASHES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in
                  zip(starts[i:i + _HASHES_AT_ONCE], ends[i:i + _HASHES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(set_bits * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) per document."""
    shape = StructType([*docs.select(F.col(id_col).alias("id")).schema, *StructType().add("fingerprint", LongType())])
    schema = to_arrow_schema(shape)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints)], schema=schema)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(hashed, shape)


def cluster_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links (value, first value of its cluster) that join all values within the radius.

    Values are added to a BK-tree one by one, each searched for first.
    """
    children: list[dict[int, int]] = [{} for _ in values]
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(1, len(values)):
        value, stack = values[i], [0]
        while stack:
            node = stack.pop()
            distance = (value ^ values[node]).bit_count()
            if distance <= radius:
                a, b = root(i), root(node)
                parent[max(a, b)] = min(a, b)
            below = children[node]
            if below:
                stack += [below[d] for d in range(distance - radius, distance + radius + 1) if d in below]
        node = 0
        while (edge := (value ^ values[node]).bit_count()) in children[node]:
            node = children[node][edge]
        children[node][edge] = i
    return [(values[i], values[root(i)]) for i in range(len(values)) if root(i) != i]


def _bucket_keys(fingerprint: Column, radius: int) -> Column:
    """One key for each choice of two blocks of bits."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(i * 64 + j), blocks[i], blocks[j]) for i, j in combinations(range(radius + 2), 2)))


def _search(radius: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.flatnonzero(np.diff(keys)) + 1
        found = [pair for group in np.split(values.view(np.uint64), cuts) for pair in cluster_links(group.tolist(), radius)]
        if found:
            both = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], schema=schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; the last bucket of a batch may go on in the next."""
        keys = values = np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["part"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy()])
            earlier = np.flatnonzero(keys != keys[-1]) if len(keys) else keys
            whole = int(earlier[-1]) + 1 if len(earlier) else 0
            yield from links(keys[:whole], values[:whole])
            keys, values = keys[whole:], values[whole:]
        yield from links(keys, values)

    return search


def near_links(distinct: DataFrame, radius: int = MAX_DISTANCE, shard: int = SHARD_FINGERPRINTS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has each ``fingerprint`` once.  Linked values may be joined
    through others; every close pair ends up connected.
    """
    keyed = distinct.select("fingerprint", F.explode(_bucket_keys(F.col("fingerprint"), radius)).alias("bucket"))
    sizes = keyed.groupBy("bucket").count().filter("count > 1").select(
        "bucket", F.ceil(F.col("count") / shard).cast("int").alias("shards"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("shards")).cast("int")
    # A row meets each other shard of its bucket once; an unsplit bucket is one part.
    others = F.filter(F.sequence(F.lit(0), F.col("shards") - 1), lambda o: (o != F.col("own")) | (F.col("shards") == 1))
    parts = (
        keyed.join(sizes, "bucket").withColumn("own", own).withColumn("other", F.explode(others))
        .select("fingerprint", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part"))
    )
    return parts.repartition("part").sortWithinPartitions("part", "fingerprint").mapInArrow(
        _search(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id reachable over
    links.  Null and empty texts have fingerprint zero and are linked like any
    other.  Rows with a null id get their group's component.  Extra columns are
    not read; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    component = connected_components(near_links(distinct, max_distance), "a", "b")
    labelled = distinct.join(component, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(load_input(spark, data_dir, "documents"))

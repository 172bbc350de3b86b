"""Mixing sources to target weights.

Every source is one long stream of words, packed into blocks of fixed length.
The mix is a set of slots, each holding one block:

1. A source's target says how many words, and so how many slots, it gets.  It
   may pass over its blocks more than once, up to ``max_passes`` times.
2. Each slot falls on an output shard by a multinomial draw, so every shard
   follows the targets up to chance while the totals are met exactly.
3. Within a pass, slot i takes block p(i), where p is a pseudorandom
   permutation of the source's blocks, computed from i alone.
4. Slots and documents meet by a join on the block's number.

All draws are hashes, so reruns give the same mix.  Word positions in a source
are summed in two steps, over about sqrt(n) lanes of sqrt(n) documents, so even
a source with most of the rows is never sorted in one task.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch.llm.common import stored, word_count
from txwatch.sources.tables import load_input

WEIGHTS = (3, 1, 2)
#: Words of the mix, as a share of all words.
MIX_SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 256
#: Expected blocks of an output shard.
SHARD_BLOCKS = 4096
_SLOTS_PER_ROW = 1 << 14
_TURNS = 8


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Per source its number (by code point, null last), source_size and target in words.

    The weights repeat over the sources in order.  Sources that would be passed
    over more than ``max_passes`` times stop there; the rest is shared by
    weight among the others.
    """
    everything = Window.partitionBy(F.lit(0))
    # Once the sources that fill up first are full, the others share what is left.
    earlier = everything.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    order = everything.orderBy(F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(everything) * share - before("most")
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(order))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1))
        .withColumn("most", F.col("source_size") * max_passes)
        .withColumn("level", left / (F.sum("weight").over(everything) - before("weight")))
        .withColumn("target", F.least(F.max("level").over(everything) * F.col("weight"), F.col("most").cast("double")))
        .select("source", "number", "source_size", "target")
    )


def _permuted(slots: DataFrame, index: str, count: str, seed: int, *keys: str) -> DataFrame:
    """Replace ``index`` by a pseudorandom permutation of 0..count-1, one for each value of the keys.

    The numbers lie in a square grid, whose columns and rows are turned by
    hashed amounts in turn.  Each turn is one-to-one, the unfilled last row
    included.
    """
    width = F.ceil(F.sqrt(count))
    height = F.ceil(F.col(count) / width)
    last = F.col(count) - (height - 1) * width
    grid = slots.withColumn("_grid", F.struct(width.alias("width"), height.alias("height"), last.alias("last")))
    g = {name: F.col(f"_grid.{name}") for name in ("width", "height", "last")}

    def turned(at: Column, turn: Column) -> Column:
        columns = turn % 2 == 0
        line = F.when(columns, at["column"]).otherwise(at["row"])
        by = F.xxhash64(F.lit(seed), *keys, turn, line) % (1 << 40)
        tall = F.when(at["column"] < g["last"], g["height"]).otherwise(g["height"] - 1)
        wide = F.when(at["row"] < g["height"] - 1, g["width"]).otherwise(g["last"])
        return F.struct(F.when(columns, F.pmod(at["row"] + by, tall)).otherwise(at["row"]).alias("row"),
                        F.when(columns, at["column"]).otherwise(F.pmod(at["column"] + by, wide)).alias("column"))

    start = F.struct(F.floor(F.col(index) / g["width"]).alias("row"), F.pmod(F.col(index), g["width"]).alias("column"))
    return grid.withColumn(index, F.aggregate(F.sequence(F.lit(1), F.lit(_TURNS)), start, turned,
                                              lambda at: at["row"] * g["width"] + at["column"])).drop("_grid")


def mix_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 7) -> DataFrame:
    """The mix, one row per slot: shard, source number, pass, block and the words it takes of the block's start.

    The last slot of a source is cut so that its total is the target, rounded.
    """
    plan = targets.filter("source_size > 0").select(
        "number", "source_size", F.floor(F.col("source_size") / block_words).alias("full"),
        F.ceil(F.col("source_size") / block_words).alias("blocks"), F.round("target").cast("long").alias("words"))
    plan = plan.withColumn("passes", F.floor(F.col("words") / F.col("source_size"))).withColumn(
        "rest", F.col("words") - F.col("passes") * F.col("source_size")).withColumn(
        "slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
    shards = F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(0))) / shard_blocks)
    ranges = plan.withColumn("shards", shards).filter("slots > 0").withColumn(
        "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_SLOTS_PER_ROW).cast("long"))))
    # Spark would otherwise judge the slots by the few rows that they unfold from.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (
        ranges.repartition(tasks, "number", "first")
        .withColumn("slot", F.explode(F.sequence("first", F.least(F.col("first") + _SLOTS_PER_ROW, F.col("slots")) - 1)))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "number", "slot"), F.col("shards")))
        .withColumn("pass", F.floor(F.col("slot") / F.col("blocks")))
        .withColumn("block", F.col("slot") - F.col("pass") * F.col("blocks"))
    )
    # In the last pass only the rest is taken; a source's short last block always ends a pass.
    pass_words = F.when(F.col("pass") < F.col("passes"), F.col("source_size")).otherwise(F.col("rest"))
    slots = slots.withColumn("words", F.least(F.lit(block_words), pass_words - F.col("block") * block_words))
    shuffled = _permuted(slots.filter("block < full"), "block", "full", seed, "number", "pass")
    return shuffled.unionByName(slots.filter("block >= full")).select("shard", "number", "pass", "block", "words")


def word_positions(sizes: DataFrame) -> DataFrame:
    """Add ``start``: the number of words before each document in its source's stream."""
    lanes = 1 + isqrt(sizes.count())
    laned = sizes.withColumn("lane", F.pmod("key", F.lit(lanes)))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    offsets = laned.groupBy("number", "lane").agg(F.sum("size").alias("words")).select(
        "number", "lane", F.coalesce(F.sum("words").over(before("number").orderBy("lane")), F.lit(0)).alias("offset"))
    inner = F.coalesce(F.sum("size").over(before("number", "lane").orderBy("key", "row")), F.lit(0))
    return laned.withColumn("inner", inner).join(offsets, ["number", "lane"]).withColumn(
        "start", F.col("offset") + F.col("inner")).drop("lane", "offset", "inner")


def taken_ranges(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The word ranges [from, to) of each document that the mix takes, with their shard and pass.

    ``sizes`` has a unique ``row``, a ``key`` hashed from the document, which
    orders the source's stream, the source's ``number`` and the ``size`` in words.
    """
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = word_positions(sizes).filter("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    at = F.col("block") * block_words - F.col("start")
    return pieces.join(mix_slots(targets, block_words).hint("merge"), ["number", "block"]).select(
        "row", "shard", "pass", F.greatest(at, F.lit(0)).alias("from"), F.least(at + F.col("words"), F.col("size")).alias("to")
    ).filter(F.col("from") < F.col("to"))


def _numbered(docs: DataFrame, *columns: Column) -> DataFrame:
    return stored(docs.select(*columns, F.monotonically_increasing_id().alias("row")), "mix-documents")


def _with_source(numbered: DataFrame, targets: DataFrame) -> DataFrame:
    """Sizes with their source's number and figures; the few sources are hashed or broadcast as Spark sees fit."""
    known = targets.withColumnRenamed("source", "_source")
    return numbered.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mixed_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per document: id, size, source_size, target and ``taken``, the words that the mix takes (repeats counted).

    A null text has no words; a null source is a source of its own.  Repeated
    rows are documents of their own.  An empty table gives an empty result.
    """
    numbered = _numbered(docs, F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                         F.xxhash64(id_col, text_col).alias("key"))
    targets = stored(source_targets(numbered, weights), "mix-targets")
    sizes = _with_source(numbered, targets)
    taken = taken_ranges(sizes.select("row", "key", "number", "size"), targets).groupBy("row").agg(
        F.sum(F.col("to") - F.col("from")).alias("taken"))
    return sizes.join(taken, "row", "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: for each pass, every unbroken run of a document's words that the mix takes in that pass.

    A document taken whole in two passes gives two rows.  One of which a pass
    leaves out some blocks gives a row for each run between the gaps, so no row
    joins words that did not follow each other.  A run keeps the spaces after
    its words; all other columns stay as they are.  Documents without words are
    not part of a mix.
    """
    numbered = _numbered(docs, F.struct("*").alias("doc"))
    text = F.col(f"doc.{text_col}")
    sizes = stored(numbered.select("row", F.xxhash64(f"doc.{id_col}", text).alias("key"), F.col(f"doc.{source_col}").alias("source"),
                                   word_count(text).alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights), "mix-targets")
    ranges = taken_ranges(_with_source(sizes, targets).select("row", "key", "number", "size"), targets)
    parts = ranges.groupBy("row", "pass").agg(
        F.sort_array(F.collect_list(F.struct("from", "to"))).alias("ranges"), F.sum(F.col("to") - F.col("from")).alias("taken"))
    # A run starts where no range ends, and ends where none starts.
    firsts = F.filter("ranges", lambda r, i: ~F.get("ranges", i - 1)["to"].eqNullSafe(r["from"]))
    lasts = F.filter("ranges", lambda r, i: ~F.get("ranges", i + 1)["from"].eqNullSafe(r["to"]))
    runs = parts.select("row", "taken", F.zip_with(firsts, lasts, lambda a, b: F.struct(a["from"].alias("from"), b["to"].alias("to"))).alias("runs"))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    # The words are bound to a name of their own, so that a text is split once and not for each run.
    cut = F.flatten(F.transform(F.array(words), lambda w: F.transform("runs", lambda r: F.array_join(
        F.slice(w, (r["from"] + 1).cast("int"), (r["to"] - r["from"]).cast("int")), ""))))
    texts = F.when(F.col("taken") == F.col("size"), F.array(text)).otherwise(cut)
    # Without its text, a document is cheap to repeat for each run.
    rest = F.col("doc").withField(text_col, F.lit(None).cast("string"))
    mixed = numbered.join(runs.join(sizes.select("row", "size"), "row"), "row").select(rest.alias("doc"), texts.alias("texts"))
    return mixed.select("doc", F.explode("texts").alias("run")).select(F.col("doc").withField(text_col, F.col("run")).alias("doc")).select("doc.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document of ``documents``."""
    return mixed_words(load_input(spark, data_dir, "documents"))

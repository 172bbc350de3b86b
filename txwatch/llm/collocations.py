"""Phrases whose words belong together, from exact counts of all frequent phrases.

Counting every run of words exactly would keep billions of phrases that occur
once.  So frequent phrases are first narrowed down by Misra-Gries summaries:

1. Each task hashes the phrases of a block of texts and sends each hash range's
   owner its hashes and counts.  An owner merges them into one summary.  When
   the summary is full, all its counters are lowered alike and the empty ones
   dropped, but never by so much that a frequent phrase could be lost.
2. The hashes left mark bits in a table of fixed size, which all tasks get.
   Longer phrases are only looked at where their parts are marked.
3. A last pass counts the marked phrases exactly, by their words.

Hashes that collide only cost an extra count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch.llm.common import stored
from txwatch.sources.tables import load_input

MOST_WORDS = 4
LEAST_COUNT = 30
PHRASES_PER_LANGUAGE = 2000
SCORE_UNITS = 2_000_000
#: A phrase is part of a longer one that has this percentage of its occurrences.
CONTAINED_PERCENT = 80

TABLE_BITS = 27
SUMMARY_COUNTERS = 1 << 18
TEXT_BYTES_PER_OWNER = 16 << 20
#: Spark hands tasks thousands of messages at once, so each is short.
MESSAGE_HASHES = 512
_BLOCK_BYTES = 4 << 20
# Pieces end at punctuation and line ends; bytes that UTF-8 never uses mark the ends of pieces and texts.
_PIECE_ENDS, _PIECE, _TEXT = b".,;:!?\n\x0b\x0c\r", b"\xff", b"\xfe"
_BYTES = bytes.maketrans(_PIECE_ENDS + b"\t", _PIECE * len(_PIECE_ENDS) + b" ")
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Block:
    """Words of some texts: their numbers in a vocabulary, where 0 and 1 end a piece and a text."""

    words: np.ndarray
    vocabulary: np.ndarray
    languages: list[str]
    language: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], languages: list[str]) -> Block:
        joined = b" \xfe ".join([b"", *texts]).lower().translate(_BYTES).replace(_PIECE, b" \xff ")
        words, vocabulary = pd.factorize(np.array([_PIECE, *joined.split()], dtype=object))
        known, names = pd.factorize(np.array(languages, dtype=object))
        # The first word is a piece's end that belongs to no text.
        return cls(words, vocabulary, list(names), np.append(known, 0)[np.cumsum(words == 1) - 1])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    texts, languages, size = [], [], 0
    for batch in batches:
        for text, language in zip(batch["text"].cast(pa.binary()), batch["lang"]):
            texts.append(text.as_py() or b"")
            languages.append(language.as_py())
            size += len(texts[-1])
            if size >= _BLOCK_BYTES:
                yield Block.of(texts, languages)
                texts, languages, size = [], [], 0
    if texts:
        yield Block.of(texts, languages)


def _hashes(names) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(n) for n in names], np.uint64)


def phrases(block: Block, table: np.ndarray | None, known: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 1 to ``MOST_WORDS`` words: the places where phrases start that may be frequent, and their hashes.

    The table of marks covers phrases of up to ``known`` words.  A phrase is left
    out if it, or a part of it, has no mark.
    """
    vocabulary = _hashes(block.vocabulary)
    at = np.arange(len(block.words))
    hashes = _hashes(block.languages)[block.language]
    passed = np.ones(len(at) + 1, bool)
    for n in range(1, MOST_WORDS + 1):
        fits = passed[at + (n > 1)] & (at + n <= len(block.words))
        at, hashes = at[fits], hashes[fits]
        word = block.words[at + n - 1]
        fits = word > 1
        at, word, hashes = at[fits], word[fits], hashes[fits]
        hashes = (hashes ^ (hashes >> np.uint64(32)) ^ vocabulary[word]) * _MIX + np.uint64(n)
        if n <= known:
            bit = hashes >> np.uint64(64 - TABLE_BITS)
            fits = (table[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1
            at, hashes = at[fits], hashes[fits]
        yield n, at, hashes
        passed = np.zeros(len(passed), bool)
        passed[at] = True


class Summary:
    """A Misra-Gries summary: counts of hashes that are at most ``lost`` too low.

    Hashes without a counter occurred at most ``lost`` times.  ``lost`` stays
    below ``least``: a summary that would exceed it has too few counters for its
    mass and grows instead.
    """

    def __init__(self, least: int, counters: int = SUMMARY_COUNTERS):
        self.least, self.counters, self.lost = least, counters, 0
        self.hashes, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def merge(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.hashes, place = np.unique(np.concatenate([self.hashes, hashes]), return_inverse=True)
        counts = np.concatenate([self.counts, counts])
        self.counts = np.zeros(len(self.hashes), np.int64)
        np.add.at(self.counts, place, counts)
        while len(self.hashes) > self.counters:
            cut = int(np.partition(self.counts, -self.counters - 1)[-self.counters - 1])
            if self.lost + cut >= self.least:
                self.counters *= 2
                continue
            self.lost += cut
            left = self.counts > cut
            self.hashes, self.counts = self.hashes[left], self.counts[left] - cut

    def frequent(self) -> np.ndarray:
        """Every hash that may occur ``least`` times."""
        return self.hashes[self.counts + self.lost >= self.least]


def _send(sizes: tuple[int, int], table, owner_bits: int):
    schema = pa.schema([("owner", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            found = [h for n, _, h in phrases(block, table and table.value, sizes[0] - 1) if sizes[0] <= n <= sizes[1]]
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            owners = (hashes >> np.uint64(64 - owner_bits)).astype(np.int32)
            cuts = np.searchsorted(owners, np.arange(1 << owner_bits), "left").tolist() + [len(owners)]
            parts = [(o, i, min(i + MESSAGE_HASHES, b)) for o, (a, b) in enumerate(zip(cuts, cuts[1:])) for i in range(a, b, MESSAGE_HASHES)]
            yield pa.RecordBatch.from_arrays([pa.array([o for o, _, _ in parts], pa.int32()), pa.array([hashes[a:b].tobytes() for _, a, b in parts], pa.binary()),
                                              pa.array([counts[a:b].astype(np.int32).tobytes() for _, a, b in parts], pa.binary())], schema=schema)

    return send


def _merge(least: int, owner_bits: int):
    schema = pa.schema([("owner", pa.int32()), ("marks", pa.binary())])

    def marks(owner: int, summary: Summary) -> pa.RecordBatch:
        bits = np.zeros(1 << (TABLE_BITS - owner_bits), np.uint8)
        bits[(summary.frequent() >> np.uint64(64 - TABLE_BITS)) & np.uint64(len(bits) - 1)] = 1
        return pa.RecordBatch.from_arrays([pa.array([owner], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], schema=schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Messages come sorted by owner; some are gathered before each merge."""
        owner, summary, held, size = None, None, [], 0

        def flush() -> None:
            nonlocal size
            if held:
                summary.merge(np.concatenate([h for h, _ in held]), np.concatenate([c for _, c in held]))
                held.clear()
                size = 0

        for batch in batches:
            for message in zip(batch["owner"], batch["hashes"], batch["counts"]):
                sender, hashes, counts = (value.as_py() for value in message)
                if sender != owner:
                    flush()
                    if summary:
                        yield marks(owner, summary)
                    owner, summary = sender, Summary(least)
                held.append((np.frombuffer(hashes, np.uint64), np.frombuffer(counts, np.int32)))
                size += len(counts) // 4
                if size >= SUMMARY_COUNTERS:
                    flush()
        flush()
        if summary:
            yield marks(owner, summary)

    return merge


def frequent_marks(texts: DataFrame, least: int) -> Broadcast:
    """The table of marks: a bit is set for every phrase of ``texts`` (``text, lang``) that occurs ``least`` times in its language."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owner_bits = min(TABLE_BITS - 3, max(3, (size // TEXT_BYTES_PER_OWNER).bit_length()))
    table, shared = np.zeros(1 << (TABLE_BITS - 3), np.uint8), None
    part = len(table) >> owner_bits
    for sizes in ((1, 2), (3, MOST_WORDS)):
        sent = texts.mapInArrow(_send(sizes, shared, owner_bits), "owner int, hashes binary, counts binary")
        merged = sent.repartition(1 << owner_bits, "owner").sortWithinPartitions("owner").mapInArrow(_merge(least, owner_bits), "owner int, marks binary")
        # The parts make up one table of fixed size, whatever the size of the corpus.
        for owner, marks in merged.collect():
            table[owner * part:(owner + 1) * part] |= np.frombuffer(marks, np.uint8)
        shared = texts.sparkSession.sparkContext.broadcast(table)
    return shared


def _count(table):
    schema = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.binary()), ("count", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            size, codes = len(block.vocabulary), block.language.astype(np.int64)
            for n, at, _ in phrases(block, table.value, MOST_WORDS):
                if n == 1:
                    totals = np.bincount(block.language[block.words > 1], minlength=len(block.languages))
                    yield pa.RecordBatch.from_pylist([{"lang": name, "words": 0, "phrase": b"", "count": int(c)} for name, c in zip(block.languages, totals)], schema)
                # A phrase is its language or the phrase without its last word, and that word.
                _, first, same, counts = np.unique(codes[at] * size + block.words[at + n - 1], return_index=True, return_inverse=True, return_counts=True)
                codes = np.zeros(len(block.words), np.int64)
                codes[at] = same
                starts = at[first]
                names = [b" ".join(block.vocabulary[block.words[s:s + n]]) for s in starts.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([block.languages[c] for c in block.language[starts]], pa.string()), pa.array([n] * len(names), pa.int32()),
                                                  pa.array(names, pa.binary()), pa.array(counts, pa.int64())], schema=schema)

    return count


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, words, phrase, count`` of all phrases of 1 to ``MOST_WORDS`` words that occur ``least`` times in their language.

    A-Z are read as lower case, and phrases don't cross punctuation or line ends.
    Rows of 0 words hold the number of all words of each language.  Null texts
    are empty; texts without a language have the language ``und``.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    parts = texts.mapInArrow(_count(frequent_marks(texts, least)), "lang string, words int, phrase binary, count long")
    counts = parts.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count")).filter((F.col("count") >= least) | (F.col("words") == 0))
    return stored(counts.withColumn("phrase", F.col("phrase").cast("string")), "phrase-counts")


def collocations(counts: DataFrame, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that scores
    lowest, and ``n`` all words of the language.  The score is 2a / (l + r) in
    millionths.  Phrases that mostly occur inside one longer phrase are left out.
    """
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    long = counts.filter("words > 1").select("lang", "words", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("parts"))
    run = lambda start, size: F.array_join(F.slice("parts", start, size), " ")

    def part(name: str) -> DataFrame:
        return counts.filter(f"words BETWEEN 1 AND {MOST_WORDS - 1}").select("lang", F.col("phrase").alias(f"{name}_phrase"), F.col("count").alias(name))

    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns(
        {"l_phrase": run(F.lit(1), F.col("k")), "r_phrase": run(F.col("k") + 1, F.col("words") - F.col("k"))})
    cuts = cuts.join(part("l"), ["lang", "l_phrase"]).join(part("r"), ["lang", "r_phrase"]).withColumns({f"exact_{c}": exact(c) for c in "alr"})
    score = F.expr(f"(CAST({SCORE_UNITS} AS DECIMAL(7,0)) * exact_a) DIV (exact_l + exact_r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Every shorter phrase inside a longer one, with the longer one's count.
    inside = long.filter("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    longest = inside.groupBy("lang", run(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    own = F.coalesce(100 * exact("longer") < CONTAINED_PERCENT * exact("a"), F.lit(True))
    kept = scored.join(longest, ["lang", "phrase"], "left").filter(own).select("lang", "phrase", "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    totals = counts.filter("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of every language of ``documents``."""
    return collocations(phrase_counts(load_input(spark, data_dir, "documents")))


def _parts_sql(words: int) -> str:
    return f"SELECT lang, {words} AS words, array_to_string(ws[i:i + {words - 1}], ' ') AS phrase FROM pieces, unnest(range(1, len(ws) - {words} + 2)) t(i)"


#: The same phrases by counting every run of words.
COLLOCATIONS_SQL = f"""
WITH pieces AS (
  SELECT lang, regexp_extract_all(piece, '[^\\x20\\x09]+') AS ws
  FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
          translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\\x0A-\\x0D]')) AS piece FROM documents)),
f AS (SELECT lang, words, phrase, CAST(count(*) AS HUGEINT) AS c FROM ({' UNION ALL '.join(map(_parts_sql, range(1, MOST_WORDS + 1)))}) GROUP BY ALL HAVING c >= {LEAST_COUNT}),
cand AS (SELECT lang, words, phrase, c AS a, string_split(phrase, ' ') AS ws FROM f WHERE words > 1),
cuts AS (
  SELECT cand.lang, cand.phrase, a, k, l.c AS l, r.c AS r, {SCORE_UNITS} * a // (l.c + r.c) AS score
  FROM cand, unnest(range(1, words)) t(k)
  JOIN f l ON l.lang = cand.lang AND l.phrase = array_to_string(ws[1:k], ' ')
  JOIN f r ON r.lang = cand.lang AND r.phrase = array_to_string(ws[k + 1:], ' ')),
best AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
kept AS (
  SELECT * FROM best WHERE NOT EXISTS (
    SELECT 1 FROM cand WHERE cand.lang = best.lang AND cand.phrase != best.phrase
      AND contains(' ' || cand.phrase || ' ', ' ' || best.phrase || ' ') AND 100 * cand.a >= {CONTAINED_PERCENT} * best.a)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM kept),
n AS (SELECT lang, sum(len(ws)) AS n FROM pieces GROUP BY lang)
SELECT lang, rank, phrase, CAST(a AS BIGINT) AS a, CAST(l AS BIGINT) AS l, CAST(r AS BIGINT) AS r, CAST(n AS BIGINT) AS n, CAST(score AS BIGINT) AS score
FROM ranked JOIN n USING (lang) WHERE rank <= {PHRASES_PER_LANGUAGE}
"""

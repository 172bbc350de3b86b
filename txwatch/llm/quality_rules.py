"""Quality rules for texts: counts of common defects, and likeness to trusted texts.

Words and pairs of words are hashed into a fixed number of buckets.  Two
multinomials over the buckets, one of trusted texts and one of the whole corpus,
give every bucket a log-likelihood ratio.  A text's score is the mean ratio of
its n-grams, and texts below a fixed threshold are rejected.

The trusted counts are smoothed with the corpus' own shares, so n-grams of which
the trusted texts say little weigh little, and a small trusted set rejects less.
All work is done by Spark's own functions; the ratios are one array of a fixed
length, which each task looks up by bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.common import WORD, broadcast_if_small, stored
from txwatch.sources.tables import load_input

BUCKETS = 1 << 16
#: Weight of the corpus' shares in the trusted multinomial, in n-grams.
PRIOR_NGRAMS = 1 << 20
#: N-grams of ratio 0 that every text is given, so that short texts need strong evidence.
NEUTRAL_NGRAMS = 50
LEAST_SCORE = -0.05

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _buckets(hashes: Column) -> Column:
    """Buckets of all words, then of each word with the next one (the last word stands alone)."""
    pairs = F.zip_with(hashes, F.slice(hashes, F.lit(2), F.size(hashes)), lambda a, b: F.xxhash64(a, b, F.lit(2)))
    return F.transform(F.concat(hashes, pairs), lambda h: h.bitwiseAND(BUCKETS - 1).cast("int"))


def repeated_words(hashes: Column, window: int = WINDOW_WORDS) -> Column:
    """Words that lie in a window of words found twice or more in the text, its first place included."""
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (window - 1), F.lit(0)))
    keys = F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + j) for j in range(1, window))))

    def again(rows: Column) -> Column:
        same = lambda row, i: row["key"].eqNullSafe(F.get(rows, i)["key"])
        return F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1))

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        places = F.sort_array(F.transform(_with(placed, again), lambda row: row["at"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        add = lambda done, at: F.struct((at + window).alias("end"), (done["words"] + window - F.greatest(done["end"] - at, F.lit(0))).alias("words"))
        return F.aggregate(places, start, add, lambda done: done["words"])

    # Most texts repeat no window and need no sorting.
    return _with(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(covered(k)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return F.coalesce(_with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))), F.lit(0))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row with ``ratios``: for each bucket, the log of its trusted share over its share in all of ``docs``.

    ``trusted`` holds the ids of the trusted rows of ``docs``; null ids match nothing.
    """
    ids = stored(trusted.select(F.col(id_col).alias("trusted_id")).dropna().distinct(), "trusted-ids")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.join(broadcast_if_small(ids), F.col("id") == F.col("trusted_id"), "left")
    ngrams = marked.select(F.col("trusted_id").isNotNull().alias("is_trusted"), F.explode(_with(_hashes(_words(F.col("text"))), _buckets)).alias("bucket"))
    counts = stored(ngrams.groupBy("bucket").agg(F.count("*").alias("corpus"), F.count_if("is_trusted").alias("trusted")), "ngram-counts")
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").fillna(0)
    table = every.agg(F.sort_array(F.collect_list(F.struct("bucket", "corpus", "trusted"))).alias("rows"),
                      F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))

    def ratio(row: Column) -> Column:
        share = row["corpus"] / F.col("corpus")
        return F.when(row["corpus"] > 0, F.log((row["trusted"] + PRIOR_NGRAMS * share) / (F.col("trusted") + PRIOR_NGRAMS) / share)).otherwise(0.0)

    return stored(table.select(F.transform("rows", ratio).alias("ratios")), "ngram-ratios")


def judged(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the defect counts, ``score``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ten words, or with over a fifth
    of its words in repeated windows.  It is kept if it passes them and scores
    at least ``LEAST_SCORE``.  Null texts have no words and score 0, as do all
    texts when no row is trusted.  Other columns are not read.
    """
    ratios = bucket_ratios(docs, trusted, id_col, text_col).scalar()
    text = F.col("text")

    def score(hashes: Column) -> Column:
        total = F.aggregate(_buckets(hashes), F.lit(0.0), lambda sum_, bucket: sum_ + F.get("ratios", bucket))
        return total / (2 * F.size(hashes) + NEUTRAL_NGRAMS)

    def facts(words: Column) -> Column:
        hashed = _with(_hashes(words), lambda h: F.struct(repeated_words(h).cast("long").alias("n_repeat_words"), score(h).alias("score")))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"), hashed.alias("hashed"))

    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"), ratios.alias("ratios"))
    rows = texts.select(id_col, F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
                        repeated_lines(text).cast("long").alias("n_dup_lines"), _with(_words(text), facts).alias("facts"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return rows.select(id_col, "facts.n_words", "facts.word_chars", "n_symbols", "n_dup_lines", "facts.hashed.*").select(
        "*", failed.alias("base_failed"), (~failed & (F.col("score") >= LEAST_SCORE)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged against those labelled as good and not toxic."""
    labels = load_input(spark, data_dir, "labels")
    return judged(load_input(spark, data_dir, "documents"), labels.filter("quality = 1 AND toxic = 0"))

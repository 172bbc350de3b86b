"""Collocations against SQL, and quality rules against a plain reading of the texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from txwatch.llm import collocations, quality_rules


def test_collocations_match_sql(spark, sf_medium):
    assert_matches_sql(collocations.document_collocations(spark, sf_medium), collocations.COLLOCATIONS_SQL, sf_medium)


def test_summaries_keep_every_frequent_hash():
    """Also when they have far fewer counters than hashes, or too few for their mass."""
    draw = np.random.default_rng(2)
    for counters in (4, 50, 500):
        summary, counts = collocations.Summary(30, counters), Counter()
        for _ in range(40):
            hashes, found = np.unique((draw.pareto(0.7, 400) * 3).astype(np.uint64), return_counts=True)
            counts.update(dict(zip(hashes.tolist(), found.tolist())))
            summary.merge(hashes, found)
        left = dict(zip(summary.hashes.tolist(), summary.counts.tolist()))
        assert summary.lost < 30 and {h for h, c in counts.items() if c >= 30} <= set(summary.frequent().tolist())
        assert all(counts[h] - summary.lost <= left.get(h, 0) <= counts[h] for h in counts)


def test_phrases_of_odd_texts(spark):
    rows = [("New  York\tCity. new york", "en"), ("NEW YORK,", None), (None, "en"), ("", "en"), ("É é. É É", None), ("new york " * 30_000, "xx")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, words int")
    counts = {(r.lang, r.phrase): r["count"] for r in collocations.phrase_counts(docs, least=2).collect() if r.words < 3}
    assert counts == {("en", ""): 5, ("en", "new"): 2, ("en", "york"): 2, ("en", "new york"): 2, ("und", ""): 6, ("und", "É"): 3,
                      ("xx", ""): 60_000, ("xx", "new"): 30_000, ("xx", "york"): 30_000, ("xx", "new york"): 30_000, ("xx", "york new"): 29_999}
    assert collocations.collocations(collocations.phrase_counts(docs.limit(0))).count() == 0


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_defect_counts_match_a_plain_reading(spark):
    random.seed(7)
    pieces = ["a", "b", "c", "é", "𝒳#", "|", "\n", "\t", " ", "\r\n", "a b c a b c", "\x0b"]
    texts = [None, "", " \n ", "a b c d e " * 20_000] + [" ".join(random.choices(pieces, k=random.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("kept", F.lit(1))
    got = quality_rules.judged(docs, docs.limit(0)).collect()
    assert sorted((r.doc_id, *r[1:6]) for r in got) == [(i, *_plain_counts(t)) for i, t in enumerate(texts)]
    for r in got:
        assert r.score == 0 and r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and r.kept != r.base_failed
    assert quality_rules.judged(docs.limit(0), docs).count() == 0


def test_scores_match_the_multinomials(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "PRIOR_NGRAMS", 3)
    texts = ["good words " * 10, "good words here " * 5, "bad %% words " * 9, "good %% " * 12, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    grams = [(t or "").split() + list(zip((t or "").split(), [*(t or "").split()[1:], None])) for t in texts]
    corpus, trusted = Counter(g for gs in grams for g in gs), Counter(g for gs in grams[:2] for g in gs)
    share = lambda g: corpus[g] / corpus.total()
    ratio = lambda g: math.log((trusted[g] + 3 * share(g)) / (trusted.total() + 3) / share(g))
    got = sorted(quality_rules.judged(docs, docs.filter("doc_id < 2").union(docs.filter("doc_id = 0"))).collect())
    assert np.allclose([r.score for r in got], [sum(map(ratio, gs)) / (len(gs) + quality_rules.NEUTRAL_NGRAMS) for gs in grams])


def test_untrusted_texts_are_rejected(spark, sf_medium):
    """Ratios learned from half of the labels judge the other half."""
    folder = os.path.join(os.path.dirname(sf_medium), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_rules.judged(docs, labels.filter("quality = 1 AND toxic = 0 AND doc_id % 2 = 0"))
    held = judged.join(labels, "doc_id").filter("doc_id % 2 = 1 AND NOT base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    bad, good = held.orderBy("quality").collect()
    assert good.kept > 0.995 and bad.kept < 0.2

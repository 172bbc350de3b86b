"""Exact and near duplicates against SQL and brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tests.compare import assert_matches_sql
from txwatch.llm import exact_dedup, simhash_dedup
from txwatch.llm.components import connected_components


@pytest.mark.parametrize("values", [[0], [5, 5, 5], [0, 1, 2, 3], [7, 1 << 43], list(range(0, 10**6, 997))])
def test_golomb_round_trip(values):
    assert exact_dedup.golomb_decode(len(values), *exact_dedup.golomb_encode(np.array(values))).tolist() == values


def test_exact_duplicates_match_sql(spark, sf_medium):
    assert_matches_sql(exact_dedup.exact_duplicates(spark, sf_medium), exact_dedup.EXACT_DUPLICATES_SQL, sf_medium)


def test_exact_duplicates_of_odd_rows(spark):
    rows = [(4, "a b"), (2, "a \n\tb"), (2, "a \n\tb"), (7, None), (8, ""), (None, "lone"), (9, " "), (10, "A b"), (11, "x " * 40_000)]
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id int, text string, digest string, id int")
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs).collect())
    assert got == [(0, None, 1, True), (2, 2, 3, False), (2, 2, 3, True), (4, 2, 3, False), (7, 7, 2, True), (8, 7, 2, False),
                   (9, 9, 1, True), (10, 10, 1, True), (11, 11, 1, True)]
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_simhash_of_short_texts():
    whole = lambda text: xxhash.xxh64_intdigest(text, 42)
    assert simhash_dedup.simhash(None) == simhash_dedup.simhash(" \n") == 0
    assert simhash_dedup.simhash("One  tWo") == whole("one two")
    a, b = whole("a b c"), whole("b c É")
    assert simhash_dedup.simhash("A b\tc É") == a & b


def test_near_duplicates_match_brute_force(spark):
    """Clusters of fingerprints around shared centres, split over many shards."""
    random.seed(5)
    centres = [random.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << random.randrange(64) for _ in range(random.randrange(4))) & (1 << 64) - 1 for c in centres for _ in range(150)}
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash_dedup.near_links(prints, radius=2, shard=20)
    label = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    root = list(range(len(values)))
    for i, v in enumerate(values):
        for j in range(i):
            if (v ^ values[j]).bit_count() <= 2 and root[i] != root[j]:
                root = [root[i] if r == root[j] else r for r in root]
    groups = lambda keys: sorted(sorted(v for v, k in zip(signed, keys) if k == key) for key in set(keys))
    assert groups([label.get(v, v) for v in signed]) == groups(root)


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(3, None), (1, ""), (5, "a b c d"), (6, "A  B c d"), (6, "A  B c d"), (None, "a b c d"), (8, "other words")],
                                 "doc_id long, text string").selectExpr("*", "'x' AS fingerprint")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect())
    assert got == [(0, 5), (1, 1), (3, 1), (5, 5), (6, 5), (6, 5), (8, 8)]
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Ids repeat, are missing, or belong to two different texts."""
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (2, "quite other words"), (None, "a b c d"),
                                  (None, "only without id"), (None, "only without id")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "only without id"), (1, "a b c d"), (2, "quite other words")]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (5, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(41)}, 98: 98, 99: 98}

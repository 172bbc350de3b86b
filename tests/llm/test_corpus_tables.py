"""Mixing, sharding, URL filtering, fixity and token totals."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import regex
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from txwatch.llm import fixity, mixing, sharding, token_rollup, url_filter


def test_permutation_is_one_to_one(spark):
    for count in (1, 2, 3, 5, 7, 1234):
        rows = spark.range(count).select(F.col("id").alias("i"), F.lit(count).cast("long").alias("n"), F.lit(1).alias("k"))
        assert sorted(r.i for r in mixing._permuted(rows, "i", "n", 3, "k").collect()) == list(range(count))


def test_mix_meets_targets_and_reruns_agree(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    first = mixing.mixed_words(docs).collect()
    assert sorted(first) == sorted(mixing.mixed_words(docs.repartition(5)).collect())
    assert all(r.taken <= 2 * r["size"] for r in first)
    source = dict(map(tuple, docs.select("doc_id", "source").collect()))
    totals: dict = {}
    for r in first:
        t = totals.setdefault(source[r.doc_id], [0, 0, r.source_size, r.target])
        t[0], t[1] = t[0] + r["size"], t[1] + r.taken
    assert all(size == source_size and abs(taken - target) <= 1 for size, taken, source_size, target in totals.values())
    # Shared out step by step: sources above their limit stop, the rest is shared again.
    names, weight, target = sorted(totals), {}, dict.fromkeys(totals, 0.0)
    weight = {n: (3, 1, 2)[i % 3] for i, n in enumerate(names)}
    left, active = 1.5 * sum(t[2] for t in totals.values()), set(names)
    while left > 1e-6:
        share = left / sum(weight[n] for n in active)
        for n in active:
            target[n] += share * weight[n]
        over = {n for n in active if target[n] >= 2 * totals[n][2]}
        left = sum(target[n] - 2 * totals[n][2] for n in over)
        target |= {n: 2.0 * totals[n][2] for n in over}
        active -= over
    assert all(abs(target[n] - totals[n][3]) < 1e-3 for n in names)


def test_mixed_documents_hold_the_taken_words(spark):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(i * 7)) + "\n", "a" if i % 3 else None, "kept") for i in range(60)] + [(None, None, None, "kept")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, row string")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in mixed.collect()]
    assert sum(len(t.split()) for _, t in texts) == round(1.5 * sum(i * 7 for i in range(60)))
    assert all(w.startswith(f"d{i}w") for i, t in texts for w in t.split())
    taken = {r.doc_id: r.taken for r in mixing.mixed_words(docs).collect()}
    assert all(sum(len(t.split()) for j, t in texts if j == i) == n for i, n in taken.items() if i)
    assert mixing.mixed_words(docs.limit(0)).count() == mixing.mixed_documents(docs.limit(0)).count() == 0


def test_mixed_texts_have_no_gaps(spark):
    """Long documents, of which the last pass takes only some blocks."""
    docs = spark.createDataFrame([(i, " ".join(map(str, range(9000))), "abc"[i % 3]) for i in range(6)], "doc_id int, text string, source string")
    mixed = [(r.doc_id, list(map(int, r.text.split()))) for r in mixing.mixed_documents(docs).collect()]
    assert any(len(words) < 9000 for _, words in mixed)
    assert all(words == list(range(words[0], words[-1] + 1)) for _, words in mixed)
    taken = {r.doc_id: r.taken for r in mixing.mixed_words(docs).collect()}
    assert all(sum(len(words) for j, words in mixed if j == i) == n for i, n in taken.items())


def test_shards_fit_their_limit(spark):
    rows = [(i, "é" * (i % 50)) for i in range(2000)] + [(-1, "x" * 5000), (None, None), (7, "é" * 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'old' AS shard", "1 AS _key", "2 AS `a.b`")
    out = sharding.sharded(docs, limit=2000).collect()
    sums: dict = {}
    for r in out:
        sums.setdefault((r.shard, r.shard_bytes), []).append(r.text_bytes)
    assert len(out) == len(rows)
    assert all(sum(sizes) == total and (total <= 2000 or sizes == [5000]) for (_, total), sizes in sums.items())
    names = [shard for shard, _ in sums]
    assert len(set(names)) == len(sums) and not any(a != b and b.startswith(a) for a in names for b in names if len(b) < 64)
    # Only buckets above the limit are split: no two neighbours would fit together.
    total = {shard: size for shard, size in sums}
    assert all(total[n] + total.get(n[:-1] + "10"[int(n[-1])], 2001) > 2000 for n in total if len(n) < 64)
    assert sharding.sharded(docs.limit(0)).count() == 0


def test_repeated_rows_share_out_over_shards(spark):
    rows = [(1, "x" * 90)] * 200 + [(2, "y" * 3000)] * 2 + [(i, "z" * 50) for i in range(3, 40)]
    out = sharding.sharded(spark.createDataFrame(rows, "doc_id int, text string"), limit=2000).collect()
    sums: dict = {}
    for r in out:
        sums.setdefault((r.shard, r.shard_bytes), []).append(r.text_bytes)
    assert sorted((r.doc_id, r.text) for r in out) == rows
    assert all(sum(sizes) == total and (total <= 2000 or sizes == [3000]) for (_, total), sizes in sums.items())


def test_listed_verdicts_match_sql(spark, sf_medium):
    assert_matches_sql(url_filter.page_verdicts(spark, sf_medium), url_filter.LISTED_VERDICTS_SQL, sf_medium)


def test_distrust_flows_against_links(spark):
    """Made-up pages: one host links to a blocked section, one to a trusted host."""
    pages = [(1, "http://friend.org/a", '<a href="http://WWW.good.com/x">'), (2, "http://www.good.com/", '<a class=a href="http://liked.org">'),
             (3, "http://spam.org/", "<A HREF=//bad.net/es/1>"), (4, "x://bad.net/es/q?a=/en/", None), (5, "http://liked.org?x", ""), (6, None, None), (7, "nohost", "")]
    docs = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_pages(docs).collect()}
    assert got == {1: ("friend.org", "/a", None, "allow"), 2: ("www.good.com", "/", "com/", "allow"), 3: ("spam.org", "/", None, "block"),
                   4: ("bad.net", "/es/q", "net/es/", "block"), 5: ("liked.org", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow")}
    assert url_filter.judged_pages(docs.limit(0)).count() == 0


def test_audit_finds_every_difference(spark):
    """One replica is deliberately damaged."""
    records = [(f, i * 100, f"{f}{i}") for f in "ab" for i in range(900)] + [("c", 0, None), ("c", 0, None), (None, 5, "x")]
    first = spark.createDataFrame(records, "file string, offset long, payload string")
    second = first.filter("NOT (file = 'a' AND offset = 300)").withColumn("payload", F.when(F.expr("file = 'b' AND offset IN (0, 89900)"), "?").otherwise(F.col("payload")))
    second = second.union(spark.createDataFrame([("d", 7, "new")], first.schema))
    got = sorted((r.file, r.offset, r.damage) for r in fixity.damaged_records(first, second, range_bytes=1000, fanout=3).collect())
    assert got == [("a", 300, "missing"), ("b", 0, "changed"), ("b", 89900, "changed"), ("d", 7, "added")]
    assert fixity.damaged_records(first, first, 1000, 3).count() == fixity.damaged_records(first.limit(0), first.limit(0)).count() == 0


def test_totals_follow_changes_and_ignore_repeated_commits(spark, tmp_path):
    schema = "doc_id int, source string, lang string, tokenizer string, tokens long"
    old = spark.createDataFrame([(1, "s", "en", "v1", 5), (2, "s", "en", "v1", 7), (3, None, None, "v1", None)], schema)
    new = spark.createDataFrame([(1, "s", "en", "v2", 6), (3, None, None, "v1", None), (4, "t", "de", "v2", 1)], schema)
    path = str(tmp_path / "rollup")
    token_rollup.commit_batch(token_rollup.signed_changes(old.limit(0), old), path, "1")
    changes = token_rollup.signed_changes(old, new)
    for batch in ("2", "2", "3"):
        token_rollup.commit_batch(changes if batch == "2" else changes.limit(0), path, batch)
    got = {tuple(r) for r in token_rollup.totals(spark, path).collect()}
    assert got == {("s", "en", "v2", 1, 6), (None, None, "v1", 1, 0), ("t", "de", "v2", 1, 1)}


def test_writers_at_once_lose_no_batch(spark, tmp_path):
    """Also of two attempts at one batch, with different numbers, the first counts."""
    path = str(tmp_path / "rollup")
    changes = lambda tokens: spark.createDataFrame([("s", "en", "v1", 1, tokens)], "source string, lang string, tokenizer string, documents long, tokens long")
    with ThreadPoolExecutor(8) as writers:
        list(writers.map(lambda n: token_rollup.commit_batch(changes(10 ** n), path, f"batch {n}"), range(8)))
    for n in range(8):
        token_rollup.commit_batch(changes(7), path, f"batch {n}")
    assert [tuple(r) for r in token_rollup.totals(spark, path).collect()] == [("s", "en", "v1", 8, 11_111_111)]


def test_parts_of_long_texts_split_like_the_whole():
    random.seed(8)
    texts = ["\u4e2d" * 280_000, "word\n" * 60_000, "", "".join(random.choices(["a", "b ", "  ", "\n", "1", "'s", "!?", "\u00e9", "\t x"], k=300_000))]
    for text in texts:
        parts = list(token_rollup.text_parts(text))
        assert "".join(parts) == text
        assert [p for part in parts for p in regex.findall(token_rollup.SPLIT, part)] == regex.findall(token_rollup.SPLIT, text)
    assert len(parts) > 3


def test_shards_draw_their_sources_at_random(spark):
    """Each output shard gets its own multinomial draw of the sources' blocks."""
    targets = spark.createDataFrame([(1, 4_000_000, 6_000_000.0), (2, 4_000_000, 2_000_000.0)], "number int, source_size long, target double")
    drawn = mixing.mix_slots(targets, 256, 500).groupBy("shard").pivot("number", [1, 2]).count().collect()
    first, total = sum(r["1"] for r in drawn), sum(r["1"] + r["2"] for r in drawn)
    assert len(drawn) == -(-total // 500) and abs(first / total - 0.75) < 0.001
    spread = sum((r["1"] - first / len(drawn)) ** 2 for r in drawn) / len(drawn)
    assert 0.5 < spread / (first / len(drawn)) < 2

"""Language identification, benchmark leaks and secrets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txwatch.llm import decontamination, language_id, secrets


def test_languages_of_held_out_documents(spark, sf_medium):
    truth = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf_medium).join(truth, "doc_id").filter("held_out AND lang IS NOT NULL")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.98


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(["hello there", "what is this", "some words", None, "", "12 !?", "é" * 70_000])],
                                 "doc_id int, text string, lang string")
    model = language_id.fit_documents(docs)
    rows = docs.select(language_id.predicted_language(spark, F.col("text"), model).alias("p")).select("p.*").collect()
    assert [r.lang for r in rows] == ["xx"] * 3 + ["und"] * 3 + ["xx"]
    assert all(0 <= r.score <= 1 for r in rows)
    untrained = language_id.fit_documents(docs.limit(0))
    assert docs.select(language_id.predicted_language(spark, F.col("text"), untrained).alias("p")).filter("p.lang = 'und'").count() == 7


def test_scarce_labelled_texts_are_all_used(spark):
    """Most labelled rows have no text, or no letter in it."""
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'xx' AS lang", "CASE WHEN id % 1000 = 0 THEN 'some words' WHEN id % 2 = 0 THEN '12' END AS text")
    sample = language_id.training_sample(docs, F.lit(True), "doc_id", "text", "lang", 400)
    assert sample.count() == 20


def test_only_long_benchmark_passages_cost_a_document(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("the", "the"), ("long", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the cat"), (2, f"the {item}"), (3, None), (4, "")], "doc_id int, text string").withColumn("leaks", F.lit(0))
    kept = corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_only_texts_in_a_known_language_stay(spark):
    texts = ["hello there you", "what is this here", "some more words", None, "", "12 !?"]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)] * 3, "doc_id int, text string, lang string").withColumn("found", F.lit(1))
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row), row.index(min(row))


def test_edit_distance_matches_plain_table():
    random.seed(2)
    for _ in range(200):
        a, b = ([random.randrange(4) for _ in range(random.randrange(1, 12))] for _ in range(2))
        assert decontamination.edit_distance(np.array(a), np.array(b)) == _distance(a, b)


def test_edited_passages_are_found_and_clean_texts_are_not():
    random.seed(3)
    words = [f"w{i}" for i in range(900)]
    items = [" ".join(random.choices(words, k=random.randrange(12, 60))) for _ in range(60)]
    index = decontamination.PassageIndex(items, 0.1, 0.95)
    texts, clean = [], [" ".join(random.choices(words, k=400)) for _ in range(60)]
    for item in items:
        passage = item.split()
        for _ in range(len(passage) // 10):
            passage[random.randrange(len(passage))] = "edited"
        texts.append(" ".join(random.choices(words, k=50) + passage + random.choices(words, k=50)).upper())
    found = [n in {m[0] for m in ms} for n, ms in enumerate(index.search(texts))]
    assert sum(found) >= 0.9 * len(items)
    assert not any(index.search(clean))
    assert all(n in {m[0] for m in ms} for n, ms in enumerate(index.search(items)))


def test_short_items_and_unspaced_scripts_are_found():
    items = ["Who was first?", "今天天气很好，我们去公园散步吧。", "パンを買う", "วันนี้อากาศดีมาก"]
    index = decontamination.PassageIndex(items, 0.1, 0.95)
    found = index.search(["So who was — first", "他说：今天天气很好我们去公园走步吧！", "明日パンを買う。", "เขาว่าวันนี้อากาศดีมากครับ", "who was the first", "パンを売る"])
    assert [[(m[0], m[3]) for m in ms] for ms in found] == [[(0, 0)], [(1, 1)], [(2, 0)], [(3, 0)], [], []]


@pytest.mark.parametrize("repetitions", [decontamination.MAX_REPETITIONS, 1])
def test_long_edited_items_are_found(monkeypatch, repetitions):
    """Also when the hashes find too few edited items."""
    monkeypatch.setattr(decontamination, "MAX_REPETITIONS", repetitions)
    random.seed(6)
    words = [f"w{i}" for i in range(5000)]
    items = [random.choices(words, k=size) for size in (300, 1100, 2100, 4200) for _ in range(5)]
    texts = []
    for item in items:
        passage = list(item)
        for _ in range(len(item) // 10):
            at, kind = random.randrange(len(passage)), random.randrange(3)
            passage[at:at + (kind > 0)] = ["edited"] * (kind < 2)
        texts.append(" ".join(random.choices(words, k=70) + passage + random.choices(words, k=70)))
    found = decontamination.PassageIndex([" ".join(i) for i in items], 0.1, 0.95).search(texts)
    assert sum([m[0] for m in ms] == [n] for n, ms in enumerate(found)) >= 0.95 * len(items)
    assert all(abs(start - 70) <= 5 and edits <= len(items[n]) // 10 for ms in found for n, start, _, edits in ms)


def test_leaks_in_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([("a", item), ("a", item), (None, None), ("short", "one two")], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"x, {item.upper()}. y {item}"), (2, None), (3, ""), (4, "one two"), (None, item)], "doc_id int, text string")
    leaks = lambda b: docs.select("doc_id", F.inline(decontamination.leaked_passages(F.col("text"), b)))
    assert sorted(map(tuple, leaks(benchmark).fillna(0).collect())) == [
        (0, "a", 0, 10, 0), (0, "short", 0, 2, 0), (1, "a", 1, 11, 0), (1, "a", 12, 22, 0), (1, "short", 1, 3, 0), (1, "short", 12, 14, 0),
        (4, "short", 0, 2, 0)]
    assert leaks(benchmark.limit(0)).count() == 0


def test_trigram_queries():
    query = secrets.trigram_query
    assert query("ab+cd") is None
    assert query("(abcd|xyz)[0-9]") == [{"abc", "bcd"}, {"xyz"}]
    assert query("[0-9a-f]{24,}") is None
    assert set(query("api_?key")) == {frozenset({"api", "pi_", "i_k", "_ke", "key"}), frozenset({"api", "pik", "ike", "key"})}


def test_secret_spans_match_a_plain_scan(spark):
    """All secrets here are made up from random pieces."""
    random.seed(4)
    pieces = ["token=", 'Token: "', "AKIA", "0123456789abcdef", "PASSWORD", "=", " ", "é", "𝒳", "api_key", "apikey", '"', "ABCDEFGH", "secret", "\n",
              "ghp_", "-----BEGIN RSA PRIVATE KEY-----"]
    rows = [(i, "".join(random.choices(pieces, k=random.randrange(25)))) for i in range(500)] + [(None, None), (1, "token=abcdef")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("key", F.lit(1))

    def plain(text):
        rules = secrets.RULES + secrets.MORE_RULES
        return sorted((m.start(), p, m.end(), r.kind) for p, r in enumerate(rules) for m in re.finditer(r.pattern, text or "", re.ASCII)
                      if len(m.group(r.group)) >= r.least)

    got = [(r.doc_id, [tuple(s) for s in r.found]) for r in secrets.secret_spans(docs).collect()]
    assert sorted(got, key=str) == sorted(((i, plain(t)) for i, t in rows), key=str)
    assert secrets.secret_spans(docs.limit(0)).count() == 0


def test_many_secrets_in_one_text(spark):
    """The time grows little faster than the number of made-up secrets."""
    text = " ".join(["token=abcdef é"] * 32_000)
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    found = secrets.secret_spans(docs).first().found
    assert len(found) == 32_000 and all((s.start, s.end) == (i * 15, i * 15 + 12) for i, s in enumerate(found))

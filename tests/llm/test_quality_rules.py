"""Quality rules: counts against a direct computation, and the binomial bound against its definition."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from mrrlens.llm.quality_rules import judge_quality, keep_good, most_rejected, with_measures

from .rows import ODD_TEXTS, documents, random_texts

PARTS = ["a b c", " ", "\n", "dog", "##", "É|", " ", "a b c\n", "\t", "x y", "NO!"]


def plain(text):
    text = text or ""
    words, seen = re.findall(r"[^\x20\x09-\x0D]+", text), {}
    for i in range(len(words) - 2):
        seen.setdefault(tuple(words[i:i + 3]), []).append(i)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = {j for places in seen.values() if len(places) > 1 for i in places for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_direct_computation(spark):
    texts = ODD_TEXTS + random_texts(PARTS, 400, 9, 40)
    rows = with_measures(documents(spark, texts)).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:] == plain(texts[row.doc_id])


@pytest.mark.parametrize("good, risk, level", [(0, 0.01, 0.01), (100, 0.01, 0.01), (600, 0.01, 0.0025), (5000, 0.02, 0.001), (200_000, 0.01, 0.001)])
def test_binomial_bound(spark, good, risk, level):
    log_term = lambda k: math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * math.log(risk) + (good - k) * math.log(1 - risk)
    below, most = 0.0, -1
    for k in range(good + 1):
        below += math.exp(log_term(k))
        if below > level:
            break
        most = k
    row = spark.range(1).select(most_rejected(F.lit(good).cast("bigint"), risk, F.lit(level)).alias("k")).first()
    assert row.k == most


def test_learned_cutoffs_reject_junk_and_keep_good_documents(spark):
    clean = [" ".join(f"w{i * 7919 % 997}x{j}" for j in range(60)) for i in range(1500)]
    junk = [text.replace(" ", " ## ") for text in clean[:300]]
    docs = documents(spark, clean + junk + [None, "short"]).withColumn("lang", F.lit(None).cast("string"))
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(0, 1800, 2)] + [(1, None)], "doc_id bigint, quality int")
    rows = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert all(rows[i].kept == (i < 1500) for i in range(1802))
    assert [rows[i].base_failed for i in (0, 1500, 1800, 1801)] == [False, False, True, True]
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(1500))
    assert judge_quality(docs, labels.limit(0)).filter("kept").count() == 1800
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_texts_are_not_shuffled_and_rows_of_one_id_stay_together(spark):
    good = [" ".join(f"w{i * 7919 % 997}x{j}" for j in range(60)) for i in range(6000)]
    docs = documents(spark, good + ["short"]).union(documents(spark, ["short", "short"], 5999))  # id 5999 is good once, 6000 never
    docs = docs.withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    try:
        kept = keep_good(docs, labels)
        assert sorted(r.doc_id for r in kept.collect()) == [*range(6000), 5999]
        assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

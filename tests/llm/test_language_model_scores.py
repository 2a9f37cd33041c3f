"""Cross-entropy difference: token counts, and target-like documents on top."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from mrrlens.llm.language_model_scores import score

from .rows import ODD_TEXTS, documents


def test_documents_like_the_target_score_higher(spark):
    rng = random.Random(4)
    near, far = [[f"{x}{i}" for i in range(30)] for x in "nf"]
    text = lambda words: " ".join(rng.choices(words, k=rng.randint(20, 60)))
    texts = [text(near) for _ in range(60)] + [text(far) for _ in range(60)] + ODD_TEXTS
    target = documents(spark, [text(near) for _ in range(20)])
    rows = {r.doc_id: r for r in score(documents(spark, texts), target).collect()}
    assert [rows[i].n_tokens for i in range(120)] == [len(t.split()) for t in texts[:120]]
    assert min(rows[i].score for i in range(60)) > max(rows[i].score for i in range(60, 120))
    assert len(rows) == len(texts) and rows[120].score == 0 == rows[120].n_tokens
    assert score(documents(spark, []), target).count() == 0


def plain(texts, target):
    """Scores from counted words and pairs; every word of either side has its own counts."""
    every = [[["<start>", *t.lower().split()] for t in side if t.split()] for side in (texts, target)]
    single = [Counter(w for t in side for w in t) for side in every]
    pair = [Counter(p for t in side for p in pairwise(t)) for side in every]
    vocabulary = len((single[0] | single[1]).keys() - {"<start>"})
    tokens = [sum(s.values()) - s["<start>"] for s in single]

    def share(model, before, word):
        seen = pair[model][before, word]
        return 0.6 * seen / (single[model][before] + 1 + seen) + 0.4 * (single[model][word] + 1) / (tokens[model] + vocabulary)

    return [sum(math.log(share(1, *p) / share(0, *p)) for p in pairwise(t)) / (len(t) - 1) for t in every[0]]


def test_rare_words_and_starts_keep_their_counts(spark):
    texts = ["a a a a b b b c c d", "a b a b x y", "b a z a", "c a b a b"]
    target = ["a b q r", "c a b"]
    rows = {r.doc_id: r.score for r in score(documents(spark, texts), documents(spark, target)).collect()}
    assert [rows[i] for i in range(4)] == pytest.approx(plain(texts, target))


def test_every_word_of_a_large_vocabulary_counts(spark):
    words = [f"w{i}" for i in range(70_000)]
    texts = [" ".join(words), " ".join(words), "rare one", "rare two", "other three"]
    target = ["rare one", "rare four"]
    rows = {r.doc_id: r.score for r in score(documents(spark, texts), documents(spark, target)).collect()}
    assert [rows[i] for i in range(5)] == pytest.approx(plain(texts, target))


def test_repeated_ids_share_a_score_and_rows_without_id_get_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "c"), (None, "a c"), (2, None)], "doc_id bigint, text string")
    rows = score(docs, documents(spark, ["a b"])).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 0), (1, 3), (1, 3), (2, 0)]
    assert len({r.score for r in rows if r.doc_id == 1}) == 1 and all(r.score == 0 for r in rows if r.doc_id != 1)

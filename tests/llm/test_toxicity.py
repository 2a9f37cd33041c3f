"""Toxicity: the noisy-or against its definition, held-out accuracy, and odd texts.

The sentences are made up for the tests; "grumbix" stands for an insult.
"""

from __future__ import annotations

import random

import numpy as np

from mrrlens.llm.toxicity import noisy_or, score, train, without_toxic

from .rows import ODD_TEXTS, documents

WORDS = "the cat sat on a mat while rain fell over green hills and rivers ran down to sea".split()


def text(rng, toxic):
    sentences = [" ".join(rng.choices(WORDS, k=8)) for _ in range(rng.randint(1, 12))]
    if toxic:
        sentences[rng.randrange(len(sentences))] = "you are a grumbix" + rng.choice(["", "es", "ing", "ly"])
    return ". ".join(sentences) + "."


def test_noisy_or():
    rows = np.array([0, 0, 2])
    assert np.allclose(noisy_or(np.array([0.5, 0.2, 1.0]), rows, 3), [1 - 0.5 * 0.8, 0, 1])


def test_held_out_documents_and_sentences(spark):
    rng = random.Random(1)
    toxic = [rng.random() < 0.2 for _ in range(600)]
    docs = documents(spark, [text(rng, t) for t in toxic])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:400])] + [(0, None), (None, 1), (9999, 1)], "doc_id bigint, toxic int")
    model = train(docs, labels)
    rows = {r.doc_id: r for r in score(docs, model).collect()}
    assert all((rows[i].score >= 0.5) == toxic[i] for i in range(400, 600))
    assert all("grumbix" in s for i in range(600) for s in rows[i].offending)
    assert {r.doc_id for r in without_toxic(docs, model).collect()} == {i for i in range(600) if not toxic[i]}
    assert without_toxic(docs, model).columns == docs.columns


def test_odd_texts_and_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    rows = score(docs, train(docs, labels)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score < 0.5 for r in rows)
    assert score(documents(spark, []), train(documents(spark, []), labels)).count() == 0

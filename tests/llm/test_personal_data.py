"""Personal data against the plain patterns, and consistent labels within a document.

All names and numbers below are made up for the tests.
"""

from __future__ import annotations

import itertools
import re

import numpy as np

from mrrlens.llm.personal_data import find_personal_data, marginals, redact

from .rows import ODD_TEXTS, documents, random_texts

PARTS = ["a.b", "@", "mail", ".com", "-", " ", "1", "22", "333", "4111 1111 1111 1111", "4111111111111112", "+49", "(0)", "555-12", ".", "x@y.de", "é", "\n", "10.0.0.255", "256."]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    every = lambda kind, pattern, passes: [(kind, *m.span()) for m in re.finditer(pattern, text or "") if passes(m)]
    return sorted(every("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True)
                  + every("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split(".")))
                  + every("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m)))
                  + every("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))


def test_known_formats_equal_the_plain_patterns(spark):
    texts = ODD_TEXTS[:4] + ["b" * 3000 + "@c.de"] + ODD_TEXTS[5:] + random_texts(PARTS, 600, 5)
    rows = find_personal_data(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert sorted(tuple(s) for s in row.known) == plain(texts[row.doc_id])
        assert {tuple(s) for s in row.known} <= {tuple(s) for s in row.spans}


def test_repeated_data_in_another_form_gets_the_same_label(spark):
    texts = [f"Call +1 (555) 010-{n}. Filler text between both. Or (555) 010-{n} at night." for n in range(1000, 1060)]
    texts += ["Part no. 555 010-9999 only"]
    rows = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    assert all([s.kind for s in rows[i]] == ["phone", "phone"] for i in range(60))
    assert rows[60] == []


def test_candidates_are_judged_in_texts_without_fixed_formats(spark):
    texts = [f"Write to user{n}@mail.de for help." for n in range(60)] + ["Or ask jo.doe (at) mail.de instead."]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert rows[60].known == [] and [tuple(s) for s in rows[60].spans] == [("email", 7, 26)]
    assert {r.doc_id: r.text for r in redact(docs).collect()}[60] == "Or ask [EMAIL] instead."


def test_messages_give_exact_marginals_on_a_chain():
    rng = np.random.default_rng(1)
    unary, pair = rng.normal(size=(4, 3)), rng.normal(size=(3, 3, 3))
    edges = np.array([(0, 1), (1, 2), (2, 3)])
    exact = np.zeros((4, 3))
    for labels in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(unary[i, x] for i, x in enumerate(labels)) + sum(pair[e, labels[a], labels[b]] for e, (a, b) in enumerate(edges)))
        for i, x in enumerate(labels):
            exact[i, x] += weight
    assert np.allclose(marginals(unary, edges, pair, rounds=100), exact / exact.sum(axis=1, keepdims=True), atol=1e-2)


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).count() == 0


def test_redacted_texts_hold_no_known_data(spark):
    texts = [None, "", "write to a.b@mail.de or a.b (at) mail.de", "host 10.0.0.1, card 4111 1111 1111 1111."]
    docs = documents(spark, texts)
    clean = redact(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [
        None, "", "write to [EMAIL] or [EMAIL]", "host [IP], card [CARD]."]

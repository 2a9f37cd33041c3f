"""Secret scan against the plain patterns, and the entropy window against its definition.

All secrets below are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from mrrlens.llm.secret_scan import find_secrets, highest_entropy, secret_scanner

from .rows import ODD_TEXTS, documents, random_texts

PARTS = ["password", "Passwd", "TOKEN", "api_key", "apikey", "secret", '"', "'", " ", "=", ":", "a1b2c3", "AKIA", "ABCDEFGH12345678",
         "deadbeef", "0123456789abcdef", "é", ".", "\n", "x"]


def plain(text):
    text = text or ""
    found = []
    for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append(("assign", *m.span()))
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_known_formats_equal_the_plain_patterns(spark):
    texts = ODD_TEXTS + random_texts(PARTS, 400, 1)
    rows = find_secrets(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert sorted(tuple(s) for s in row.spans if s.kind != "entropy") == plain(texts[row.doc_id])


@pytest.mark.parametrize("run", ["", "a", "aaaaaaaaaaaaaaaaaaaaaaaaa", "abcdefghijabcdefghij0123456789", "Zk3vQ9xL2mN8pR5tW7yB4cD6fG1hJ0"])
def test_running_entropy_equals_the_definition(run):
    def entropy(s):
        return -sum(n / len(s) * math.log2(n / len(s)) for n in Counter(s).values())

    expected = max((entropy(run[i:i + 20]) for i in range(max(1, len(run) - 19)) if run), default=0)
    assert highest_entropy(run, 20) == pytest.approx(expected)


def test_random_strings_are_added_and_harmless_ones_are_not():
    scan = secret_scanner()
    secret = "Zk3vQ9xL2mN8pR5tW7yB4cD6"
    harmless = ["123e4567-e89b-12d3-a456-426614174000", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
                "donaudampfschifffahrtsgesellschaft", "12345678901234567890123", "z1" * 20]
    assert scan([f"key {secret} end"]) == [[("entropy", 4, 28)]]
    assert scan(harmless) == [[] for _ in harmless]


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).count() == 0

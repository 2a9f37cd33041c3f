"""License notices against looking at every block of every text."""

from __future__ import annotations

import random
import re

from mrrlens.llm.license_scan import BLOCK, NAMES, NOTICES, find_licenses

from .rows import ODD_TEXTS, documents


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text):
    """Places of phrases, their labels, all labels and the best share, without any filter."""
    words, places, names, labels, score = split(text), [], set(), set(), 0.0
    for template in (*NAMES, *NOTICES):
        own = split(template.text)
        if template.phrase:
            found = [i for i in range(len(words)) if words[i:i + len(own)] == own]
            places += found
            names |= {template.label} if found else set()
            labels |= {template.label} if found else set()
            score = 1.0 if found else score
            continue
        for start in range(0, max(1, len(words)), BLOCK // 2):
            share = len(set(own) & set(words[start:start + BLOCK])) / len(set(own))
            if share >= template.least:
                labels.add(template.label)
                score = max(score, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None), sorted(names), sorted(labels), score)


def made_up_texts():
    """Invented texts: notices, whole or with some words missing, between common and template words."""
    rng = random.Random(3)
    pool = sorted({w for t in (*NAMES, *NOTICES) for w in split(t.text)}) + [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            words += rng.choices(pool, k=rng.randint(0, 90))
            words += [w for w in rng.choice((*NAMES, *NOTICES)).text.split() if rng.random() < 0.9]
        texts.append(rng.choice([" ", "\n", "-", " / "]).join(words))
    return texts


def test_notices_equal_a_search_of_every_block(spark):
    texts = ODD_TEXTS + made_up_texts() + ["CC BY-NC 4.0", "cc-by cc_by ccby CC\nBY", "The MIT Licenseé", "Apache", "license apache license"]
    found = {r.doc_id: tuple(r)[1:] for r in find_licenses(documents(spark, texts)).collect()}
    expected = [plain(text) for text in texts]
    assert [found[i] for i in range(len(texts))] == expected
    assert {label for row in expected for label in row[5]} == {t.label for t in (*NAMES, *NOTICES)}
    assert find_licenses(documents(spark, [])).count() == 0

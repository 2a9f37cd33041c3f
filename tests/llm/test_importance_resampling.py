"""Importance resampling against hashing every run of words by itself."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from mrrlens.llm.importance_resampling import resample

from .rows import ODD_TEXTS, documents, random_texts


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(texts, target):
    found = [buckets(text) for text in texts]
    s, t = (Counter(b for _, own in side for b in own) for side in (found, map(buckets, target)))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, (words, own) in enumerate(found):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    eligible = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(eligible[:5 * len(eligible) // 100], 1)}
    return [(*r[:4], rank.get(r[0])) for r in rows]


def test_weights_and_draw_equal_plain_hashing(spark):
    parts = ["word ", "Wörd-", "the ", "x\n\n", "\U0001f600 ", "a", "É", "1.5 ", "\t_ ", "long" * 40 + " ", "of the ", "the_the "]
    texts = ODD_TEXTS + random_texts(parts, 400, 5, 90)
    target = ["the long word of the word", None, "", "a É 1.5", "of the the"]
    found = [tuple(r) for r in resample(documents(spark, texts).repartition(4), documents(spark, target)).collect()]
    assert sorted(found) == plain(texts, target)
    assert sum(r[4] is not None for r in found) > 10
    assert resample(documents(spark, []), documents(spark, target)).count() == 0

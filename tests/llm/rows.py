"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

#: Invented texts: none, empty, blank, one word, very long, control characters, combining marks.
ODD_TEXTS = [None, "", " \n\t ", "word", "a" * 30_000, "x " * 20_000, "\x00\x1c\x85\u2028 a\x0b b", "e\u0301\u00a0\U0001f600 ok",
             "\n\n  two   blanks \n", "don't  stop", "7" * 50, "= = == ===", "1.2.3.4.5.6.7.8.9"]


def documents(spark, texts, first_id=0):
    """Documents with an extra column whose name operators also use for results."""
    rows = [(i, text, "x") for i, text in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, spans string")


def random_texts(parts, count, seed, length=12):
    """Texts put together from the given parts."""
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, length))) for _ in range(count)]

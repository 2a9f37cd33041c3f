"""URL filter against direct matching with regular expressions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from mrrlens.llm.url_filter import LOW_VALUE_PAGES, WildcardAutomaton, filter_urls, site_rule
from mrrlens.llm.word_hashes import text_bytes


def as_regex(glob):
    return re.compile("".join(".*" if p == "**" else "[^/]*" if p == "*" else re.escape(p) for p in re.split(r"(\*\*|\*)", glob)), re.S)


def test_automaton_equals_regular_expressions():
    rng = random.Random(3)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**", "é"]) for _ in range(rng.randint(1, 7))).replace("***", "**") for _ in range(60)]
    globs = [g for g in globs if "***" not in g] + [p.pattern for p in LOW_VALUE_PAGES]
    strings = ["".join(rng.choice("ab/é") for _ in range(rng.randint(0, 9))) for _ in range(300)] + [".x/login", "a" * 5000]
    fits = WildcardAutomaton(globs).fits(*text_bytes(pa.array(strings)))
    assert np.array_equal(fits, [[bool(as_regex(g).fullmatch(s)) for g in globs] for s in strings])


def test_longest_site_rule_decides(spark):
    rules = [site_rule("net/", "block"), site_rule("example.net/en/", "allow"), site_rule("org/fr/", "allow")]
    cases = [
        (1, "https://Www.Example.NET/en/1?x#y", "www.example.net", "/en/1", "example.net/en/", "allow"),
        (2, "http://example.net/de/", "example.net", "/de/", "net/", "block"),
        (3, "http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (4, "http://a.org/x.net/", "a.org", "/x.net/", None, "allow"),
        (5, "http://a.net", "a.net", "", None, "allow"),
        (6, "//a.net/", "", "", None, "allow"),
        (7, None, "", "", None, "allow"),
        (8, "x://a.org/fr/\n://b", "a.org", "/fr/\n://b", "org/fr/", "allow"),
        (8, "x://É.org?/fr/", "É.org", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, url, "extra") for i, url, *_ in cases], "page_id bigint, url string, verdict string")
    assert {tuple(r) for r in filter_urls(pages, rules).collect()} == {(c[0], *c[2:]) for c in cases}
    assert filter_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in filter_urls(pages, [], default="block").collect()} == {"block"}

"""URL filtering with many wildcard rules at once.

All rules are packed, one bit per pattern symbol, into a few 64-bit words. A shift and a
mask per character of the URL then move every rule forward together (Shift-And), for all
URLs of an Arrow batch at the same time. A rule with a wildcard keeps its bit alive while
characters pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .word_hashes import text_bytes


class Rule(NamedTuple):
    """A verdict for URLs; of several that fit, the highest ``weight`` decides, then the first."""

    pattern: str
    verdict: str
    weight: int = 0
    name: str | None = None


def site_rule(name: str, verdict: str) -> Rule:
    """A rule ``host/path`` for a host, its subdomains and every path that starts so; longer names decide."""
    host, _, path = name.partition("/")
    return Rule(f"*.{host}/{path}**", verdict, len(name), name)


#: Wildcard rules for pages that carry no text worth training on. ``*`` stands for any
#: characters but ``/``, ``**`` for any characters.
LOW_VALUE_PAGES = tuple(Rule(p, "block") for p in (
    "**/login**", "**/signin**", "**/cart/**", "**/checkout/**", "**/wp-admin/**", "**/cgi-bin/**",
    "**/ads/**", "*.doubleclick.*/**", "*casino*/**", "*xxx*/**", "**.exe", "**.zip", "**.jpg", "**.png"))


class WildcardAutomaton:
    """Shift-And masks of glob patterns, each of which has to fit a whole byte string."""

    def __init__(self, patterns: Sequence[str]):
        symbols = []  # per bit: the byte it needs, and the bytes that may pass while it waits
        self.final, starts = [], []
        for pattern in patterns:
            starts.append(len(symbols))
            symbols.append((None, self._wild(pattern, 0)))  # the state before any byte
            at = 0
            while at < len(pattern):
                if pattern[at] == "*":
                    at += 2 if pattern[at:at + 2] == "**" else 1
                    continue
                for i, byte in enumerate(raw := pattern[at].encode()):
                    symbols.append((byte, self._wild(pattern, at + 1) if i == len(raw) - 1 else ""))
                at += 1
            self.final.append(len(symbols) - 1)
        self.words = -(-len(symbols) // 64) or 1
        self.next = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        for i, (byte, wild) in enumerate(symbols):
            word, bit = i // 64, np.uint64(1 << i % 64)
            if byte is not None:
                self.next[byte, word] |= bit
            if wild:
                self.stay[:, word] |= bit
                if wild == "*":
                    self.stay[ord("/"), word] &= ~bit
            if i in starts:
                self.start[word] |= bit

    @staticmethod
    def _wild(pattern: str, at: int) -> str:
        return "**" if pattern[at:at + 2] == "**" else "*" if pattern[at:at + 1] == "*" else ""

    def fits(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Boolean matrix: string by pattern."""
        states = np.tile(self.start, (len(bounds) - 1, 1))
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        active, starts = states[order], bounds[:-1][order]
        left = len(order)
        lasting = lengths[order]
        for i in range(int(lasting[0]) if left else 0):
            while lasting[left - 1] <= i:
                left -= 1
            now, byte = active[:left], data[starts[:left] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            active[:left] = moved & self.next[byte] | now & self.stay[byte]
        states[order] = active
        final = np.array(self.final, np.int64)
        return (states[:, final // 64] >> (final % 64).astype(np.uint64) & np.uint64(1)).astype(bool)


def url_host(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow",
                id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge every URL, as (id, host, path, rule, verdict).

    Rules see ``.host/path``. ``rule`` is the deciding rule's name, NULL if it has none or
    none fits; then ``default`` is the verdict. A NULL URL or one without ``://`` has an empty
    host and path. Repeated rows are judged each for itself, other columns are ignored.
    """
    rules = sorted(rules, key=lambda r: -r.weight)  # stable: the first of equals stays first
    names, verdicts = [*(r.name for r in rules), None], [*(r.verdict for r in rules), default]
    kind = pages.schema[id_column].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WildcardAutomaton([r.pattern for r in rules])
        for batch in batches:
            fits = automaton.fits(*text_bytes(batch.column(3)))
            best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(rules)) if rules else np.zeros(len(fits), int)
            yield pa.record_batch([*batch.columns[:3], pa.array([names[i] for i in best], pa.string()),
                                   pa.array([verdicts[i] for i in best], pa.string())],
                                  names=[id_column, "host", "path", "rule", "verdict"])

    url = F.col(url_column)
    parts = pages.select(id_column, url_host(url).alias("host"), url_path(url).alias("path"))
    return parts.withColumn("canonical", F.concat(F.lit("."), "host", "path")).mapInArrow(
        judge, f"`{id_column}` {kind}, host string, path string, rule string, verdict string")

"""Secrets in texts: known formats, and strings whose characters are too evenly mixed.

Three known formats are always reported: an assignment to a name such as ``password``,
an access key id and a long hexadecimal run. Beyond them, every long run of key-like
characters is read through a sliding window. The window's Shannon entropy is kept up to
date from character counts, one character in and one out, and compared with the limit of
the run's character class. Runs that match the allow list are left alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from .spans import Span, scan_texts

KNOWN_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"


class CharacterClass(NamedTuple):
    """Runs made of ``alphabet`` are suspicious from ``bits`` of entropy in one window."""

    alphabet: str
    bits: float


#: The first class whose alphabet covers a run decides. A random window of 20 characters has
#: about 3.3 bits in hexadecimal and 4.1 in base 64; words of natural language stay near 3.3.
CLASSES = (CharacterClass("0-9", math.inf), CharacterClass("0-9A-Fa-f", 3.0),
           CharacterClass("0-9A-Za-z", 3.7), CharacterClass("0-9A-Za-z+/_=-", 3.8))
#: Harmless runs that look random: UUIDs, alphabets written out, keys from public documentation.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"(?i).*(abcdefghij|0123456789|qwertyuiop).*",
           r".*EXAMPLE(KEY)?")


def highest_entropy(run: str, window: int) -> float:
    """Highest Shannon entropy, in bits, of any ``window`` consecutive characters of ``run``."""
    window = min(window, len(run))
    if not window:
        return 0.0
    weigh = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    counts: dict[str, int] = {}
    total, least = 0.0, math.inf
    for i, char in enumerate(run):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += weigh[n + 1] - weigh[n]
        if i >= window - 1:
            least = min(least, total)
            n = counts[gone := run[i - window + 1]]
            counts[gone] = n - 1
            total += weigh[n - 1] - weigh[n]
    return math.log2(window) - least / window


def secret_scanner(window: int = 20, classes: Sequence[CharacterClass] = CLASSES, allowed: Sequence[str] = ALLOWED):
    """A function from texts to their secret spans."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    access, hexadecimal = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
    candidate = re.compile(rf"[0-9A-Za-z+/_=-]{{{window},}}")
    limits = [(re.compile(f"[{c.alphabet}]+"), c.bits) for c in classes]
    harmless = re.compile("|".join(f"(?:{x})" if not x.startswith("(?i)") else f"(?i:{x[4:]})" for x in allowed) or r"(?!)")
    digit, letter = re.compile("[0-9]"), re.compile("[A-Za-z]")

    def suspicious(run: str) -> bool:
        if not digit.search(run) or not letter.search(run) or harmless.fullmatch(run):
            return False
        bits = next((bits for alphabet, bits in limits if alphabet.fullmatch(run)), math.inf)
        return bits < math.inf and highest_entropy(run, window) >= bits

    def scan(text: str) -> list[Span]:
        found: list[Span] = []
        if "=" in text or ":" in text:
            found += [("assign", *m.span()) for m in assign.finditer(text) if m.end(2) - m.start(2) >= 6]
        found += [("access", *m.span()) for m in access.finditer(text)]
        found += [("hex", *m.span()) for m in hexadecimal.finditer(text)]
        known = sorted(span[1:] for span in found)
        for m in candidate.finditer(text):
            if suspicious(m[0]) and not any(start < m.end() and m.start() < end for start, end in known):
                found.append((ENTROPY_KIND, *m.span()))
        return found

    return lambda texts: [scan(text) for text in texts]


def find_secrets(documents: DataFrame, window: int = 20, classes: Sequence[CharacterClass] = CLASSES,
                 allowed: Sequence[str] = ALLOWED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secret spans of every text as (id, spans), offsets in code points.

    Known formats always stay; spans of kind ``entropy`` are added where no known format
    lies. NULL and empty texts have no spans, repeated rows are scanned each for itself,
    other columns are ignored, and an empty table gives an empty one.
    """
    return scan_texts(documents, lambda: secret_scanner(window, classes, allowed), id_column, text_column)

"""Personal data in texts, labelled consistently within each document.

Four fixed formats are always reported. A document often repeats such data in another
form: a phone number without its country code, a card number with a slip of one digit, an
address written with "(at)". A skip-chain conditional random field finds these. Its nodes
are the known spans, whose labels are given, and further candidates. Neighbouring nodes
share a potential, and so do nodes with similar content, however far apart they stand
(the skip edges). Loopy message passing then settles the candidates' labels, for all
documents of an Arrow batch at once.

The potentials are log ratios of counts over the whole corpus (piecewise training): how
often a feature value, a pair of neighbours or a pair of similar nodes carries each label.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import Span, scan_texts

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
#: Share of the unlabelled candidates assumed to be personal data that the formats missed.
MISSED_SHARE = 0.05
#: Pairs of similar nodes assumed to agree before any are counted, against one that does not.
AGREEING = 20
#: Marks the kinds of spans that the random field adds, until they are told apart.
ADDED = "+"
#: Neighbours further apart than this many characters share no potential.
NEAR = 200


class Node(NamedTuple):
    start: int
    end: int
    label: int  # in LABELS; -1: to be found
    features: tuple[str, ...]
    keys: tuple[str, ...]  # nodes with a key in common are similar


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


class TextReader:
    """Finds the known spans of a text, and the nodes of its random field."""

    def __init__(self):
        self.local = re.compile(r"[A-Za-z0-9._%+-]*")
        self.domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
        self.ip = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
        self.card = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
        self.phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
        self.any_digit = re.compile(r"[0-9]")
        self.numbers = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?![0-9A-Za-z])")
        self.spelled = re.compile(r"[A-Za-z0-9._%+-]+(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9.-]+", re.I)
        self.not_digit = re.compile(r"[^0-9]+")

    def emails(self, text: str) -> Iterator[Span]:
        """Every ``@`` with a local part before and a dotted domain behind it, left to right."""
        done, at = 0, text.find("@")
        while at >= 0:
            start = at - self.local.match(text[max(done, at - 1000):at][::-1]).end()
            while start > done and at - start >= 1000 and self.local.fullmatch(text[start - 1]):
                start -= 1  # a local part of over 1000 characters
            found = self.domain.match(text, at + 1) if start < at else None
            if found:
                done = found.end()
                yield "email", start, done
            at = text.find("@", max(done, at + 1))

    def known(self, text: str) -> list[Span]:
        found = list(self.emails(text))
        if not self.any_digit.search(text):
            return found
        found += [("ip", *m.span()) for m in self.ip.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
        for m in self.card.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(digits := self.not_digit.sub("", m[0])) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in self.phone.finditer(text) if 9 <= len(self.not_digit.sub("", m[0])) <= 15]
        return found

    def nodes(self, text: str, known: list[Span]) -> list[Node]:
        """Known spans and candidates in reading order; a candidate never overlaps a known span."""
        found = [self._node(text, start, end, LABELS.index(kind)) for kind, start, end in known]
        taken = sorted(span[1:] for span in known)
        candidates = list(self.numbers.finditer(text)) if self.any_digit.search(text) else []
        if "@" in text or "(at" in text.lower() or "[at" in text.lower():
            candidates += self.spelled.finditer(text)
        at = 0
        for start, end in sorted(m.span() for m in candidates):
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                found.append(self._node(text, start, end, -1))
        return sorted(found)

    def _node(self, text: str, start: int, end: int, label: int) -> Node:
        own = text[start:end]
        digits = self.not_digit.sub("", own)
        if re.search(r"@|[(\[]at[)\]]", own, re.I):
            address = re.sub(r"\x20?[(\[]at[)\]]\x20?", "@", own.lower())
            return Node(start, end, label, ("address",), (address, address.partition("@")[0]))
        before = re.search(r"([^\W\d_]*)[\W_]*$", text[max(0, start - 24):start])[1].lower()
        features = (f"digits {min(len(digits), 20)}", f"marks {''.join(sorted({c for c in own if not c.isdigit()}))}",
                    f"after {sum(before.encode()) % 509}")
        # the last digits tie a number to itself without its country code; either half of a long
        # number ties it to itself with one slip
        half = len(digits) // 2
        keys = (digits[-7:],) if half < 6 else (digits[-7:], f"<{digits[:half]}", f">{digits[half:]}")
        return Node(start, end, label, features, keys)


def _edges(nodes: list[Node]) -> Iterator[tuple[str, int, int]]:
    """Neighbours, and each node with the last one before it that shares a key."""
    seen: dict[str, int] = {}
    for i, node in enumerate(nodes):
        if i and node.start - nodes[i - 1].end <= NEAR:
            yield "near", i - 1, i
        for j in {seen[k] for k in node.keys if k in seen}:
            yield "similar", j, i
        seen.update(dict.fromkeys(node.keys, i))


class Potentials(NamedTuple):
    """Log potentials of the random field."""

    features: dict[str, np.ndarray]
    edges: dict[str, np.ndarray]


def learn_potentials(documents: DataFrame, text_column: str = "text") -> Potentials:
    """Count labels by feature value and by edge over all documents.

    Feature values are of a fixed, small number of kinds, so the counts that come back to
    the caller do not grow with the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = TextReader(), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                nodes = reader.nodes(text, reader.known(text)) if text else []
                for node in nodes:
                    for feature in ("any", *node.features):
                        counts[feature, max(node.label, 0), 0] += 1
                for kind, i, j in _edges(nodes):
                    if nodes[i].label > 0 and nodes[j].label > 0:
                        counts[kind, nodes[i].label, nodes[j].label] += 1
        keys = list(counts)
        yield pa.record_batch([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                               pa.array([k[2] for k in keys], pa.int32()), pa.array(counts.values(), pa.int64())],
                              names=["value", "label", "other", "n"])

    rows = (documents.select(text_column).mapInArrow(count, "value string, label int, other int, n bigint")
            .groupBy("value", "label", "other").agg(F.sum("n").alias("n")).collect())
    of_feature = defaultdict(lambda: np.zeros(len(LABELS)))
    of_edge = {kind: np.zeros((len(LABELS), len(LABELS))) for kind in ("near", "similar")}
    for value, label, other, n in rows:
        if value in of_edge:
            of_edge[value][label, other] += n
        else:
            of_feature[value][label] += n
    overall = of_feature.pop("any", np.zeros(len(LABELS)))
    overall = overall + 1
    features = {"": _normal(np.r_[overall[0], overall[1:] + MISSED_SHARE * overall[0] / len(KINDS)])}
    prior = overall / overall.sum()
    for value, counts in of_feature.items():
        share = (counts + 5 * prior) / (counts.sum() + 5)
        share[1:] += MISSED_SHARE * share[0] / len(KINDS)
        features[value] = np.log(share / share.sum()) - np.log(prior)
        features[value] -= features[value].mean()
    near = of_edge["near"][1:, 1:] + of_edge["near"][1:, 1:].T + 0.5
    free = near.sum(axis=1, keepdims=True) * near.sum(axis=0, keepdims=True) / near.sum()
    neighbours = np.zeros((len(LABELS), len(LABELS)))
    neighbours[1:, 1:] = np.clip(np.log(near / free), -2, 2)
    same = np.trace(of_edge["similar"])
    agree = max(0.0, np.log((same + AGREEING) / (of_edge["similar"].sum() - same + 1)))
    return Potentials(features, {"near": neighbours, "similar": agree * (2 * np.eye(len(LABELS)) - 1)})


def _normal(weights: np.ndarray) -> np.ndarray:
    return np.log(weights / weights.sum())


def marginals(unary: np.ndarray, edges: np.ndarray, pair: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Label probabilities of all nodes by damped loopy sum-product.

    unary: node by label; edges: (from, to) rows; pair: edge by label of from by label of to.
    """
    if not len(edges):
        beliefs = unary
    else:
        start, end = np.r_[edges[:, 0], edges[:, 1]], np.r_[edges[:, 1], edges[:, 0]]
        table = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.r_[np.arange(len(edges)) + len(edges), np.arange(len(edges))]
        messages = np.zeros((len(start), unary.shape[1]))
        for _ in range(rounds):
            beliefs = unary.copy()
            np.add.at(beliefs, end, messages)
            rest = (beliefs[start] - messages[back])[:, :, None] + table
            top = rest.max(axis=1, keepdims=True)
            new = np.log(np.exp(rest - top).sum(axis=1)) + top[:, 0]
            new -= new.max(axis=1, keepdims=True)
            moved = np.abs(new - messages).max()
            messages = 0.5 * messages + 0.5 * new
            if moved < 1e-3:
                break
        beliefs = unary.copy()
        np.add.at(beliefs, end, messages)
    shares = np.exp(beliefs - beliefs.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def data_scanner(potentials: Potentials, least: float = 0.5):
    """A function from texts to their spans: the known ones, then candidates labelled with ``least``
    probability, their kinds marked with ``ADDED``."""
    reader = TextReader()

    def scan(texts: list[str]) -> list[list[Span]]:
        found, nodes, owner, edges, kinds = [], [], [], [], []
        for i, text in enumerate(texts):
            found.append(reader.known(text) if text else [])
            own = reader.nodes(text, found[i]) if text else []
            if any(n.label < 0 for n in own):
                for kind, a, b in _edges(own):
                    edges.append((len(nodes) + a, len(nodes) + b))
                    kinds.append(kind)
                nodes += own
                owner += [i] * len(own)
        if not nodes:
            return found
        none = np.zeros(len(LABELS))
        unary = np.array([potentials.features[""] + sum(potentials.features.get(f, none) for f in n.features) / len(n.features)
                          if n.label < 0 else np.where(np.arange(len(LABELS)) == n.label, 0.0, -50.0) for n in nodes])
        pair = np.array([potentials.edges[k] for k in kinds]).reshape(-1, len(LABELS), len(LABELS))
        shares = marginals(unary, np.array(edges, np.int64).reshape(-1, 2), pair)
        for node, i, share in zip(nodes, owner, shares):
            if node.label < 0 and share[1:].max() >= least:
                found[i].append((ADDED + LABELS[1 + int(share[1:].argmax())], node.start, node.end))
        return found

    return scan


def find_personal_data(documents: DataFrame, potentials: Potentials | None = None, least: float = 0.5,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data as (id, known, spans), offsets in code points.

    ``known`` holds the spans of the fixed formats, ``spans`` these and the ones that the
    random field adds. Potentials are learned from the same
    documents if none are given. NULL and empty texts have no spans, repeated rows are read
    each for itself, other columns are ignored, and an empty table gives an empty one.
    """
    potentials = potentials or learn_potentials(documents, text_column)

    marked = scan_texts(documents, lambda: data_scanner(potentials, least), id_column, text_column)
    plain = F.transform("spans", lambda s: F.struct(F.ltrim(s["kind"], F.lit(ADDED)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return marked.select(id_column, F.filter("spans", lambda s: ~s["kind"].startswith(ADDED)).alias("known"), plain.alias("spans"))


def redact(documents: DataFrame, potentials: Potentials | None = None, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind, such as ``[EMAIL]``; other columns stay as they are.

    Finds the same spans as :func:`find_personal_data`; overlapping ones are replaced together. A
    NULL text stays NULL. No text is shuffled.
    """
    shared = tuple(potentials or learn_potentials(documents, text_column))
    at = documents.columns.index(text_column)

    def clean(text: str | None, spans: list[Span]) -> str | None:
        for kind, start, end in sorted(_united(spans), key=lambda s: -s[1]):
            text = f"{text[:start]}[{kind.strip(ADDED).upper()}]{text[end:]}"
        return text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = data_scanner(Potentials(*shared), least)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            new = pa.array(map(clean, texts, scanner([text or "" for text in texts])), batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([new if i == at else column for i, column in enumerate(batch.columns)], names=batch.schema.names)

    return documents.mapInArrow(run, documents.schema)


def _united(spans: list[Span]) -> list[Span]:
    """Spans without overlaps; overlapping ones become one of the first one's kind."""
    out: list[Span] = []
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if out and start < out[-1][2]:
            out[-1] = (out[-1][0], out[-1][1], max(end, out[-1][2]))
        else:
            out.append((kind, start, end))
    return out

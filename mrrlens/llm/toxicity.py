"""Toxic documents and their offending sentences, learned from labels of whole documents.

Labels say only whether a document is toxic, not where (multiple-instance learning). Each
sentence gets a probability from its words and their beginnings. A document is toxic if at least one sentence is, so
its probability is the noisy-or of theirs, and the document labels train the sentence model
through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_hashes import WordHasher, slices, text_bytes

#: Words fall into so many features by hash.
FEATURES = 1 << 18
#: Words also count by their first bytes, as inflected forms share them.
STEMS = (4, 5, 6)
_LETTERS = set(range(48, 58)) | set(range(65, 91)) | set(range(97, 123)) | set(range(128, 256))
_BREAKS = bytes(b for b in range(256) if b not in _LETTERS)
_ENDS = b".!?\n"


class Sentences(NamedTuple):
    """Distinct features of each sentence, sentence after sentence.

    row: text of each sentence; first: its first feature; feature: all features; start: its first
    word's byte.
    """

    row: np.ndarray
    first: np.ndarray
    feature: np.ndarray
    start: np.ndarray

    def sizes(self) -> np.ndarray:
        """How many features each sentence has."""
        return np.diff(np.r_[self.first, len(self.feature)])


class SentenceReader:
    """Cuts texts into sentences at ``.``, ``!``, ``?`` and line ends; sentences without a word are left out."""

    def __init__(self):
        self.hasher = WordHasher(_BREAKS)
        self.is_end = np.zeros(256, np.uint8)
        self.is_end[list(_ENDS)] = 1

    def read(self, column: pa.Array) -> Sentences:
        data, bounds = text_bytes(column)
        words = self.hasher.words(data, bounds)
        if not len(words.row):
            none = np.empty(0, np.int64)
            return Sentences(none, none, none, none)
        place = np.cumsum(self.is_end[data], dtype=np.int64)[words.start] + words.row  # a new text begins a new sentence
        new = np.r_[True, place[1:] != place[:-1]]
        sentence = np.cumsum(new) - 1
        hashes = [words.hash, *(self.hasher.beginnings(words, n) for n in STEMS)]
        keys = np.unique(np.concatenate([sentence * FEATURES + (h % np.uint64(FEATURES)).astype(np.int64) for h in hashes]))
        of = keys // FEATURES
        return Sentences(words.row[new], np.flatnonzero(np.r_[True, of[1:] != of[:-1]]), keys % FEATURES, words.start[new])


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def sentence_scores(self, sentences: Sentences) -> np.ndarray:
        if not len(sentences.row):
            return np.empty(0)
        return _sigmoid(np.add.reduceat(self.weights[sentences.feature], sentences.first) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def noisy_or(scores: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Probability that at least one sentence of each row is toxic; 0 without sentences."""
    return -np.expm1(np.bincount(row, np.log1p(-np.minimum(scores, 1 - 1e-12)), rows))


def fit(parts: list[tuple[Sentences, np.ndarray]], least_score: float = 4.0, steps: int = 100, decay: float = 1e-5) -> ToxicityModel:
    """Fit sentence weights to document labels, given in parts, by gradient steps through the noisy-or (Adam).

    Only features that toxic documents hold more often than chance (by a standard score of
    ``least_score``) have weights. Their log odds among documents are the starting point.
    """
    toxic = np.concatenate([labels for _, labels in parts]) if parts else np.empty(0)
    if not toxic.any():
        return ToxicityModel(np.zeros(FEATURES), -10.0)
    holders, toxic_holders = np.zeros(FEATURES), np.zeros(FEATURES)  # documents with each feature
    for sentences, labels in parts:
        pairs = np.unique(np.repeat(sentences.row.astype(np.int64), sentences.sizes()) * FEATURES + sentences.feature)
        holders += np.bincount(pairs % FEATURES, minlength=FEATURES)
        toxic_holders += np.bincount(pairs % FEATURES, labels[pairs // FEATURES], FEATURES)
    share = min(toxic.mean(), 1 - 1e-6)
    telling = toxic_holders - holders * share >= least_score * np.sqrt(holders * share * (1 - share) + 1)
    odds = np.log((toxic_holders + 0.5) / (holders - toxic_holders + 0.5)) - np.log(share / (1 - share))
    weights, bias = np.where(telling, odds, 0.0), -6.0

    # sentences without a telling feature all score alike: they are only counted
    features, places, rows, plain, texts, kept = [], [], [], [], 0, 0
    for sentences, labels in parts:
        used = telling[sentences.feature]
        owner, place = np.unique(np.repeat(np.arange(len(sentences.row)), sentences.sizes())[used], return_inverse=True)
        features.append(sentences.feature[used])
        places.append(place + kept)
        rows.append(sentences.row[owner] + texts)
        plain.append(np.bincount(sentences.row, minlength=len(labels)) - np.bincount(sentences.row[owner], minlength=len(labels)))
        texts, kept = texts + len(labels), kept + len(owner)
    feature, place, row, plain = map(np.concatenate, (features, places, rows, plain))
    momentum, energy = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        scores, plain_score = _sigmoid(np.bincount(place, weights[feature], len(row)) + bias), _sigmoid(np.float64(bias))
        clean = np.bincount(row, np.log1p(-np.minimum(scores, 1 - 1e-12)), len(toxic)) + plain * np.log1p(-plain_score)
        whole = np.clip(-np.expm1(clean), 1e-9, 1)
        pull = np.where(toxic == 1, -(1 - whole) / whole, 1.0)
        of_sentence = pull[row] * scores
        slope = np.r_[np.bincount(feature, of_sentence[place], FEATURES), of_sentence.sum() + (pull * plain).sum() * plain_score] / len(toxic)
        slope[:-1] += decay * weights
        momentum, energy = 0.9 * momentum + 0.1 * slope, 0.99 * energy + 0.01 * slope ** 2
        move = 0.1 * momentum / (1 - 0.9 ** step) / (np.sqrt(energy / (1 - 0.99 ** step)) + 1e-6)
        weights, bias = weights - move[:-1] * telling, bias - move[-1]
    return ToxicityModel(weights, float(bias))


def train(documents: DataFrame, labels: DataFrame, most_documents: int = 8000) -> ToxicityModel:
    """Fit a model to at most ``most_documents`` labelled documents, picked by a hash of their id.

    labels: (doc_id, toxic), 1 or 0; other values are ignored. More labels than that hardly
    change the model, and the bound keeps its training in memory.
    """
    picked = (labels.select("doc_id", "toxic").filter("toxic in (0, 1) and doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents))
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", F.col("toxic").cast("int"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SentenceReader()
        for batch in batches:
            for part in slices(batch, "text"):
                found = reader.read(part.column(0))
                arrays = (found.row, found.first, found.feature, part.column(1).to_numpy(zero_copy_only=False))
                yield pa.record_batch([pa.array([a.astype(np.int32).tobytes()], pa.binary()) for a in arrays], names=["row", "first", "feature", "toxic"])

    parts = []
    for row, first, feature, toxic in texts.mapInArrow(read, "row binary, first binary, feature binary, toxic binary").collect():
        row, first, feature, toxic = (np.frombuffer(x, np.int32) for x in (row, first, feature, toxic))
        parts.append((Sentences(row, first, feature, first), toxic))
    return fit(parts)


def score(documents: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """Toxicity of every whole text as (doc_id, score, offending).

    ``offending`` lists the sentences with a probability of at least ``least``, as text. NULL and
    empty texts score 0. Repeated rows are scored each for itself, other columns are ignored,
    and an empty table gives an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, model = SentenceReader(), ToxicityModel(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                found = reader.read(part.column(1))
                scores = model.sentence_scores(found)
                offending: list[list[str]] = [[] for _ in range(part.num_rows)]
                data, bounds = text_bytes(part.column(1))
                for i in np.flatnonzero(scores >= least):
                    row = found.row[i]
                    end = found.start[i + 1] if i + 1 < len(found.row) and found.row[i + 1] == row else bounds[row + 1]
                    offending[row].append(data[found.start[i]:end].tobytes().decode().strip())
                yield pa.record_batch([part.column(0), pa.array(noisy_or(scores, found.row, part.num_rows), pa.float64()),
                                       pa.array(offending, pa.list_(pa.string()))], names=["doc_id", "score", "offending"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, offending array<string>")


def without_toxic(documents: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The documents that score below ``least``, with all their columns. No text is shuffled."""
    shared, names = documents.sparkSession.sparkContext.broadcast(tuple(model)), documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, model = SentenceReader(), ToxicityModel(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                found = reader.read(part.column(names.index("text")))
                scores = noisy_or(model.sentence_scores(found), found.row, part.num_rows)
                yield part.filter(pa.array(scores < least))

    return documents.mapInArrow(run, documents.schema)

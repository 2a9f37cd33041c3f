"""Drawing documents that resemble target texts, by importance weights of hashed word features.

Features are runs of one to three words, counted in buckets by the CRC-32 of their text. The
weight of a document is the sum of its features' gains: logarithms of how much more often a bucket
occurs in the target texts than in all documents. Gumbel noise added to the weights turns taking
the best into drawing without replacement.

No feature is ever put together as text. The distinct words of a part of the texts form an
Aho-Corasick dictionary in which a word stands between blanks and carries its CRC and its length.
One scan of the part emits these payloads in reading order, and the CRC of a run of words follows
from the payloads of neighbours, because CRCs are linear.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import numbered
from .word_hashes import slices

BUCKETS = 10_000
#: A-Z in lower case, a blank for every other ASCII byte that is neither letter nor digit.
FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Stands between texts. It is no word, and never left in a folded text.
_END = "\n"
#: Texts are scanned in parts of about so many bytes, which bounds the dictionary.
_PART = 1 << 22


class CrcShifts:
    """crc(a + b) is shifted(crc(a), len(b)) ^ crc(b); one table of 1024 entries per length."""

    def __init__(self):
        self.place: dict[int, int] = {}
        self.tables = np.empty((0, 4, 256), np.uint32)

    def add(self, lengths: list[int]) -> None:
        new = [n for n in lengths if n not in self.place]
        tables = np.zeros((len(new), 4, 256), np.uint32)
        for table, length in zip(tables, new):
            self.place[length] = len(self.place)
            zeros = bytes(length)
            none = zlib.crc32(zeros)
            for bit in range(32):
                table[bit // 8, np.arange(256) >> bit % 8 & 1 == 1] ^= np.uint32(zlib.crc32(zeros, 1 << bit) ^ none)
        self.tables = np.concatenate([self.tables, tables])

    def shifted(self, crc: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """``crc`` moved by the length whose table stands at ``place``."""
        t = self.tables
        return t[place, 0, crc & 255] ^ t[place, 1, crc >> 8 & 255] ^ t[place, 2, crc >> 16 & 255] ^ t[place, 3, crc >> 24]


def feature_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words of each text, row of each feature, bucket of each feature)."""
    from ahocorasick import Automaton

    folded = [f" {text.encode().translate(FOLDED).decode()} " for text in texts]
    dictionary, lengths = Automaton(), set()
    dictionary.add_word(_END, -1)
    for word in {word for text in folded for word in text.split(" ") if word}:
        data = word.encode()
        lengths.add(len(data))
        dictionary.add_word(f" {word} ", len(data) << 32 | zlib.crc32(data))
    dictionary.make_automaton()
    payload = np.fromiter(map(itemgetter(1), dictionary.iter(_END.join(folded))), np.int64)

    is_end = payload < 0
    row, payload = np.cumsum(is_end)[~is_end], payload[~is_end]
    shifts = CrcShifts()
    shifts.add([1, *sorted(lengths - {1})])
    crc, length = (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32
    known = np.array(list(shifts.place))
    order = np.argsort(known)
    place = order[np.searchsorted(known, length, sorter=order)]
    blank, one = np.uint32(zlib.crc32(b" ")), shifts.place[1]
    rows, buckets, run = [row], [crc % BUCKETS], crc
    for more in (1, 2):
        run = shifts.shifted(shifts.shifted(run[:-1], one) ^ blank, place[more:]) ^ crc[more:]
        whole = row[more:] == row[:len(run)]
        rows.append(row[more:][whole])
        buckets.append(run[whole] % BUCKETS)
    return np.bincount(row, minlength=len(texts)), np.concatenate(rows), np.concatenate(buckets)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket's features occur in all of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text", _PART):
                total += np.bincount(feature_buckets([text or "" for text in part.column(0).to_pylist()])[2], minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target texts."""
    a = (target + 1.0) * (documents.sum() + float(BUCKETS))
    b = (documents + 1.0) * (target.sum() + float(BUCKETS))
    return np.floor(1000 * np.log(a / b)).astype(np.int64)


def importance_weights(documents: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document; texts without words weigh 0."""
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _PART):
                words, row, bucket = feature_buckets([text or "" for text in part.column(1).to_pylist()])
                weight = np.bincount(row, gains[bucket], part.num_rows).astype(np.int64)  # sums below 2^53 are exact
                yield pa.record_batch([part.column(0), pa.array(words), pa.array(np.bincount(row, minlength=part.num_rows)), pa.array(weight)],
                                      names=["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents, as (doc_id, n_features, weight, score, rank).

    All documents return a row; ``rank`` counts the drawn ones from 1, best score first and then
    smaller id, and is NULL for the others. Only documents of at least ``least_words`` words can be
    drawn, and the share is one of these. NULL counts as an empty text, repeated rows are drawn
    each for itself with the same noise, other columns are ignored, an empty table gives an
    empty one, and without target texts rare features weigh most. The noise depends on
    ``seed`` and the id alone.
    """
    weights = importance_weights(documents, target)
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    part = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_text).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296.0)))
    eligible = F.col("n_words") >= least_words
    scored = weights.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (~eligible).cast("int").alias("group"))
    ranked = numbered(scored, [F.col("score").desc(), F.col("doc_id")], "group")
    drawn = (F.col("group") == 0) & (F.col("number") < F.floor(F.col("total") * percent / 100))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("number") + 1).alias("rank"))

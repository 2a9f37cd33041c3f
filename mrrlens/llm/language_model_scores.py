"""Cross-entropy difference: how much closer a document is to target texts than to the corpus.

Two bigram models, one of the target texts and one of all documents, share one vocabulary, every
word of either, and one form. A document's score is the mean difference of its tokens' losses,
background minus target, so higher scores are closer to the target.

No task holds the whole vocabulary. Documents are dealt into groups by id; a group asks once for
each of its distinct words and pairs how often all documents and all target texts hold it, and the
answers come back in the order of the questions. So a pair found everywhere costs each group one
entry, like a rare one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_hashes import WordHasher, mixed, slices, text_bytes

#: Key of a text's start. The keys of words are odd, all others even.
START = np.uint64(2)
#: Weight of the bigram estimate against that of single words.
BIGRAM_SHARE = 0.6
_PACKET = 1 << 20


class Grams(NamedTuple):
    """Words of some texts in reading order, and the distinct keys of words, pairs and starts."""

    row: np.ndarray
    starts: np.ndarray  # whether a word is its text's first
    keys: np.ndarray  # sorted
    place: np.ndarray  # in keys: of all words, then of their pairs with the word before, then of starts
    n: np.ndarray  # how often each key occurs


def _grams(parts: Iterable[pa.RecordBatch], hasher: WordHasher) -> Grams:
    rows, words, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    for part in parts:
        found = hasher.words(*text_bytes(part.column("text")))
        rows.append(found.row + at)
        words.append(found.hash | np.uint64(1))
        at += part.num_rows
    row, word = np.concatenate(rows), np.concatenate(words)
    starts = np.ones(len(row), bool)
    starts[1:] = row[1:] != row[:-1]
    before = np.roll(word, 1)
    before[starts] = START
    pair = mixed(mixed(before) + word) & ~np.uint64(1)
    return Grams(row, starts, *np.unique(np.concatenate([word, pair, before[starts]]), return_inverse=True, return_counts=True))


def _questions(grams: Grams, group: int | None, buckets: int) -> dict[str, pa.Array]:
    """The keys and their counts, packed by bucket; buckets follow the order of the keys."""
    bucket = (grams.keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ends = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
    return {"bucket": pa.array(range(buckets), pa.int32()), "group": pa.array([group] * buckets, pa.int32()),
            "keys": cut(grams.keys), "n": cut(grams.n.astype(np.int64))}


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _answers(questions: pa.Table) -> pa.Table:
    """Counts of a bucket's keys in all documents and in the target, for each group that asks.

    Every group gets an answer from every bucket, with the bucket's share of the vocabulary and of
    the tokens, so their sums are those of the whole corpus.
    """
    kinds, place = np.unique(_joined(questions["keys"], np.uint64), return_inverse=True)
    n, groups = _joined(questions["n"], np.int64), questions["group"].to_pylist()
    ends = np.r_[0, np.cumsum(pc.binary_length(questions["keys"]).to_numpy() // 8)].astype(np.int64)
    of_target = np.repeat([g is None for g in groups], np.diff(ends))
    counts = [np.bincount(place[side], n[side], len(kinds)).astype(np.int64) for side in (~of_target, of_target)]
    is_word = kinds & np.uint64(1) == 1
    asking = [(g, a, b) for g, a, b in zip(groups, ends, ends[1:]) if g is not None]
    same = lambda x: pa.array([int(x)] * len(asking), pa.int64())
    back = lambda count: pa.array([count[place[a:b]].tobytes() for _, a, b in asking], pa.binary())
    return pa.table({
        "group": pa.array([g for g, _, _ in asking], pa.int32()), "bucket": same(questions["bucket"][0].as_py()).cast(pa.int32()),
        "in_all": back(counts[0]), "in_target": back(counts[1]), "vocabulary": same(is_word.sum()),
        "all_tokens": same(counts[0][is_word].sum()), "target_tokens": same(counts[1][is_word].sum())})


def _parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in table.to_batches():
        yield from slices(batch, "text")


def _scores(texts: pa.Table, answers: pa.Table) -> pa.Table:
    grams = _grams(_parts(texts), WordHasher())
    answers = answers.sort_by("bucket")
    many = len(grams.row)
    word, pair = grams.place[:many], grams.place[many:2 * many]
    before = np.roll(word, 1)
    before[grams.starts] = grams.place[2 * many:]
    vocabulary = pc.sum(answers["vocabulary"]).as_py()

    def loss(counts: str, tokens: str) -> np.ndarray:
        count = _joined(answers[counts], np.int64).astype(float)
        seen = count[pair]
        return -np.log(BIGRAM_SHARE * seen / (count[before] + 1 + seen)
                       + (1 - BIGRAM_SHARE) * (count[word] + 1) / (pc.sum(answers[tokens]).as_py() + vocabulary))

    gain = loss("in_all", "all_tokens") - loss("in_target", "target_tokens")
    ids = texts["doc_id"].combine_chunks()
    owner = pc.fill_null(pc.index_in(ids, pc.unique(ids.drop_null())), -1).to_numpy(zero_copy_only=False) + 1
    n, total = np.bincount(owner[grams.row], minlength=len(ids) + 1), np.bincount(owner[grams.row], gain, len(ids) + 1)
    n[0] = total[0] = 0  # rows without an id
    return pa.table({"doc_id": ids, "n_tokens": n[owner].astype(np.int64), "score": (total / np.maximum(n, 1))[owner]})


def score(documents: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, score) of all documents; ``target`` has a column ``text``.

    NULL and empty texts have no tokens and score 0. Rows that share an id are scored together,
    rows without an id count in the background and get 0; other columns are ignored. Words and
    pairs are told apart by 63 bits of hash.
    """
    buckets = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(texts: pa.Table) -> pa.Table:
        return pa.table(_questions(_grams(_parts(texts), WordHasher()), texts["group"][0].as_py(), buckets))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts, held = WordHasher(), [], 0
        packet = lambda: pa.RecordBatch.from_pydict(_questions(_grams(parts, hasher), None, buckets))
        for batch in batches:
            for part in slices(batch, "text"):
                parts.append(part)
                held += part.nbytes
                if held >= 8 * _PACKET:
                    yield packet()
                    parts, held = [], 0
        if parts:
            yield packet()

    spread = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))  # rows without an id go by their text
    dealt = documents.select(F.pmod(spread, F.lit(buckets)).cast("int").alias("group"), "doc_id", "text")
    kind = "bucket int, group int, keys binary, n binary"
    answers = (dealt.groupBy("group").applyInArrow(ask, kind).union(target.select("text").mapInArrow(tell, kind))
               .groupBy("bucket").applyInArrow(_answers, "group int, bucket int, in_all binary, in_target binary, "
                                                         "vocabulary bigint, all_tokens bigint, target_tokens bigint"))
    return dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        _scores, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, score double")

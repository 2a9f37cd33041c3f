"""Packing tokenised documents into training sequences of fixed length.

Only lengths matter for packing, and there are at most as many as a sequence has tokens. So the
plan is made for the histogram of lengths: patterns of a few lengths that nearly fill a
sequence are enumerated, non-negative least squares finds how often to repeat each, and what
rounding leaves over is packed best-fit, longest first. Pieces then find their places by their
length and their rank among pieces of that length, which is distributed work.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import stash

#: A task forgets its words when it knows so many, to bound its memory.
MOST_WORDS = 500_000

#: Pieces of one length are ranked in so many parts.
PARTS = 1024
FAR = 1 << 45


class Run(NamedTuple):
    """``count`` pieces of one length, one in each of consecutive sequences, all at one offset."""

    length: int
    count: int
    sequence: int
    offset: int


class WordIds(dict):
    """Token ids of words between ASCII white space, as little-endian 32-bit integers.

    The tokenizer drops white space and lower-cases, so a text's ids are those of its words with A-Z
    in lower case. It also parts letters from marks, so a word's closing marks are encoded once for
    all words. It keeps ASCII letters in a row together, so words of these alone go straight to its
    merges; other new words are encoded some at a time, with a separator between them.
    """

    _SEPARATOR, _AT_ONCE = "\0", 60
    _MARKS = bytes(b for b in range(128) if not chr(b).isalnum())
    _LETTERS = frozenset(chr(c) for c in range(256) if chr(c).isalnum())  # lower case keeps these one letter

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.separator, = self.tokenizer.encode(self._SEPARATOR, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.encode().lower().split() for text in texts]
        if len(self) >= MOST_WORDS:
            self.clear()
        new, marked = set().union(*split).difference(self), []
        for word in [word for word in new if word[-1] in self._MARKS]:
            core = word.rstrip(self._MARKS)
            if core and (core[-1] < 128 or core[-2:].decode(errors="ignore")[-1:] in self._LETTERS):
                marked.append((word, core, word[len(core):]))
        new.difference_update([word for word, _, _ in marked])
        new.update([part for _, *parts in marked for part in parts if part not in self])
        self._learn(new)
        self.update([(word, self[core] + self[marks]) for word, core, marks in marked])
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def _learn(self, new: set[bytes]) -> None:
        words, merged = [], self.merges.tokenize
        for word in new:
            if word.isalpha():  # of bytes: ASCII letters only
                ids = [token.id for token in merged(word.decode())]
                self[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                words.append(word)
        groups = [words[i:i + self._AT_ONCE] for i in range(0, len(words), self._AT_ONCE)]
        texts = [f" {self._SEPARATOR} ".join([word.decode() for word in group]) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = [*(4 * np.flatnonzero(ids == self.separator)).tolist(), 4 * len(ids)]
            if len(ends) > len(group):  # a word holds the separator itself
                self.update((word, np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()) for word in group)
                continue
            ids = ids.tobytes()
            self.update(zip(group, [ids[start:end] for start, end in zip([0, *[end + 4 for end in ends]], ends)]))


def binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values``, of the given lengths, as an Arrow array of their bytes."""
    ends = np.r_[0, np.cumsum(lengths)] * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """Every document's ids and an end mark, cut where longer than ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32) and, with ``keep_ids``, ``ids``. The checksum is that of
    little-endian 32-bit integers. ``ids`` has 16 bits for each where the vocabulary allows, since they are
    written and shuffled; :func:`place` widens them.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path)
        stored = "<u2" if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, starts, ids = [], [], []
                for i, found in enumerate(words.encode([text or "" for text in part.column(1).to_pylist()])):
                    found += end
                    for start in range(0, len(found), 4 * capacity):
                        rows.append(i)
                        starts.append(start // 4)
                        ids.append(found[start:start + 4 * capacity])
                starts, lengths = np.array(starts, np.int64), np.array([len(x) // 4 for x in ids], np.int64)
                columns = {"doc_id": part.column(0).take(pa.array(rows, pa.int64())), "piece": (starts // capacity).astype(np.int32), "start": starts,
                           "length": lengths, "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64())}
                if keep_ids:
                    columns["ids"] = binaries(np.frombuffer(b"".join(ids), "<u4").astype(stored), lengths)
                yield pa.record_batch(columns)

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids)


def patterns(histogram: np.ndarray, capacity: int, width: int = 8, most_parts: int = 6, least_fill: float = 0.99) -> list[tuple[int, ...]]:
    """Few-piece patterns of length classes that fill at least ``least_fill`` of a sequence.

    A class holds ``width`` neighbouring lengths; its longest stands for all, so that every
    choice of members fits.
    """
    classes = [c for c in range(-(-capacity // width), 0, -1) if histogram[(c - 1) * width + 1:c * width + 1].any()]
    whole = capacity // width
    found: list[tuple[int, ...]] = []

    def extend(parts: tuple[int, ...], left: int) -> None:
        fitting = next((c for c in classes if c <= min(left, parts[-1] if parts else left)), None)
        if fitting is None or len(parts) == most_parts:
            if parts:
                found.append(parts)
            return
        extend((*parts, fitting), left - fitting)
        if len(parts) in (1, 2):  # also try a clearly shorter second or third part
            shorter = next((c for c in classes if c <= fitting * 2 // 3), None)
            if shorter:
                extend((*parts, shorter), left - shorter)

    for first in classes:
        extend((first,), whole - first)
    return [shape for shape in dict.fromkeys(found) if sum(shape) >= least_fill * whole]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 300) -> np.ndarray:
    """x >= 0 with a small ||ax - b||, for non-negative a and b, by multiplicative steps."""
    x = np.full(a.shape[1], b.sum() / max(1.0, a.sum()))
    square, target = a.T @ a, a.T @ b
    for _ in range(rounds):
        x *= (target + 1e-12) / (square @ x + 1e-12)
    return x


def plan(histogram: np.ndarray, capacity: int, width: int = 8) -> list[Run]:
    """Places for all pieces of a length histogram (index: length), gapless in every sequence."""
    left = histogram.astype(np.int64).copy()
    runs: list[Run] = []
    sequences = 0
    shapes = patterns(left, capacity, width)
    open_bins: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, count)
    if shapes:
        count = -(-capacity // width)
        a = np.zeros((count + 1, len(shapes)))
        for j, shape in enumerate(shapes):
            np.add.at(a[:, j], list(shape), 1)
        of_class = np.array([left[max(0, (c - 1) * width + 1):c * width + 1].sum() for c in range(count + 1)], float)
        of_class[0] = 0
        for shape, repeats in sorted(zip(shapes, nonnegative_least_squares(a, of_class)), key=lambda x: -x[1]):
            repeats = int(repeats)
            while repeats > 0:  # one stretch of sequences for every choice of exact lengths
                took, used = repeats, []
                for c in shape:
                    inside = range(min(c * width, capacity), (c - 1) * width, -1)
                    length = next((n for n in inside if left[n] > used.count(n)), None)
                    if length is None:
                        break
                    used.append(length)
                    took = min(took, int(left[length]) // used.count(length))
                if len(used) < len(shape) or took < 1:
                    break
                offset = 0
                for length in used:
                    runs.append(Run(length, took, sequences, offset))
                    left[length] -= took
                    offset += length
                open_bins.setdefault(capacity - offset, []).append((sequences, took))
                sequences += took
                repeats -= took
    free = sorted(room for room in open_bins if room)
    for length in np.flatnonzero(left)[::-1]:
        length, rest = int(length), int(left[length])
        while rest:
            at = bisect_left(free, length)
            if at == len(free):  # nothing has room: as many new sequences as the rest fills
                took = -(-rest // (capacity // length))
                room, first = capacity, sequences
                sequences += took
            else:
                room = free[at]
                first, took = open_bins[room].pop()
                if not open_bins[room]:
                    free.pop(at)
            used = min(rest, took)
            runs.append(Run(length, used, first, capacity - room))
            rest -= used
            for new_room, start, count in ((room - length, first, used), (room, first + used, took - used)):
                if count and new_room:
                    if not open_bins.get(new_room):
                        insort(free, new_room)
                    open_bins.setdefault(new_room, []).append((start, count))
    return runs


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, keep_ids: bool = True) -> DataFrame:
    """Place every token of every document, as (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    With ``keep_ids``, the pieces' ids come along as ``ids``, little-endian 32-bit integers; see
    :func:`sequences`. NULL and empty texts are a lone end mark. Repeated rows are packed each
    for itself, other columns are ignored, and an empty table gives an empty one.
    """
    return place(stash(tokenised_pieces(documents, tokenizer_path, capacity, keep_ids=keep_ids), "packing_pieces"), capacity)


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens; ``ids`` become 32-bit integers."""
    # Ranks among pieces of one length: ranks within a part of them, plus the parts before. So no
    # length, however frequent, meets in one task.
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)))
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most capacity rows
        histogram[length] = n
    runs = sorted(plan(histogram, capacity), key=lambda run: run.length)
    table = np.array(runs, np.int64).reshape(-1, 4)
    before = np.cumsum(table[:, 1]) - table[:, 1]
    first = before - before[np.searchsorted(table[:, 0], table[:, 0])] if len(table) else before  # rank of each run's first piece
    shared = pieces.sparkSession.sparkContext.broadcast((table[:, 0] * FAR + first, first, table[:, 2], table[:, 3]))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    among = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(among) - 1).join(counts, ["length", "part"])
              .select(*(c for c in pieces.columns if c != "part"), (F.col("rank") + F.col("earlier")).alias("rank")))
    kept = [c for c in ranked.columns if c != "rank"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, sequence, offset = shared.value
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = np.searchsorted(keys, batch.column("length").to_numpy() * FAR + rank, "right") - 1
            columns = {c: batch.column(c) for c in kept} | {"sequence_id": sequence[run] + rank - first[run], "offset": offset[run]}
            if "ids" in kept and batch.num_rows:
                ids, lengths = b"".join(batch.column("ids").to_pylist()), batch.column("length").to_numpy()
                columns["ids"] = binaries(np.frombuffer(ids, f"<u{len(ids) // lengths.sum()}").astype("<u4"), lengths)
            yield pa.record_batch(columns)

    schema = ranked.select(*kept).schema.add("sequence_id", LongType()).add("offset", LongType())
    return ranked.mapInArrow(find, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of :func:`pack`, as (sequence_id, length, ids); at most ``capacity`` tokens each."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.aggregate(
        parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))

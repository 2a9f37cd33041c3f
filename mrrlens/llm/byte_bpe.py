"""Byte-level BPE encoding and decoding, without special tokens.

Texts are made of far fewer distinct words than words. Each task therefore folds the ranked
merges over the bytes of its distinct words, many words at once, keeps the result, and encodes
its texts by joining the kept pieces. Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .word_hashes import slices

#: Unicode white space, as the inside of a character class.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The vocabulary's split pattern, with its white space spelled out.
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: A task forgets its words when it knows so many, to bound its memory.
MOST_WORDS = 500_000
#: Pieces of more bytes are merged one by one.
LONG_PIECE = 100
#: Above all ranks.
NO_TOKEN = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def joined_pairs(ranks: dict[bytes, int]) -> np.ndarray:
    """Every two tokens that join, as one number, with the rank of the joined token; in order."""
    joined = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                    for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
    return np.array(joined, np.int64).reshape(-1, 2).T.copy()


class Pairs:
    """Which two tokens join to which token, for looking up many neighbours at once.

    ``joined`` are the pairs of :func:`joined_pairs`, if they are known already.
    """

    def __init__(self, ranks: dict[bytes, int], joined: np.ndarray | None = None):
        self.keys, self.ranks = joined_pairs(ranks) if joined is None else joined
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the joined tokens, ``NO_TOKEN`` where two tokens don't join."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_TOKEN)


def merge_all(pieces: list[bytes], pairs: Pairs) -> list[bytes]:
    """Token ids of each piece as bytes of 32-bit integers.

    Every step joins, in all pieces that still have any, the neighbours of lowest rank, leftmost first.
    """
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    token = pairs.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    rank = np.full(len(token), NO_TOKEN)  # of each token joined with the next
    inside = np.flatnonzero(owner[:-1] == owner[1:])
    rank[inside] = pairs.join(token[inside], token[inside + 1])
    done_owner, done_token = [], []
    while len(token):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
        open_pieces = best >> 32 != NO_TOKEN
        at = best[open_pieces] & 0xFFFFFFFF
        token[at] = rank[at]
        going = np.repeat(open_pieces, np.diff(np.r_[starts, len(token)]))
        done_owner.append(owner[~going])
        done_token.append(token[~going])
        going[at + 1] = False
        at = np.cumsum(going)[at] - 1
        owner, token, rank = owner[going], token[going], rank[going]
        last = np.r_[owner[1:] != owner[:-1], True] if len(owner) else going[:0]
        before = at[(at > 0) & (owner[at - 1] == owner[at])] - 1
        changed = np.r_[at[~last[at]], before]
        rank[at[last[at]]] = NO_TOKEN
        rank[changed] = pairs.join(token[changed], token[changed + 1])
    if not done_owner:
        return []
    owner, token = np.concatenate(done_owner), np.concatenate(done_token).astype(np.int32)
    order = np.argsort(owner, kind="stable")
    ids, ends = token[order].tobytes(), (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for one piece, with a heap of joinable neighbours: a long piece does not take quadratic time."""
    size = len(piece)
    after = list(range(1, size + 1))  # start of the next part; a part ends there
    before = list(range(-1, size - 1))
    alive = [True] * size
    heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, at, end = heapq.heappop(heap)
        middle = after[at]
        if not alive[at] or middle >= size or after[middle] != end:
            continue  # one of the two has been joined meanwhile
        alive[middle], after[at] = False, end
        if end < size:
            before[end] = at
            if (rank := ranks.get(piece[at:after[end]])) is not None:
                heapq.heappush(heap, (rank, at, after[end]))
        if (left := before[at]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    return [ranks[piece[i:after[i]]] for i in range(size) if alive[i]]


class WordEncoder:
    """Keeps the ids of words as bytes of 32-bit integers; a word is white space with what follows it."""

    def __init__(self, ranks: dict[bytes, int], pairs: Pairs):
        import re

        import regex

        self.ranks, self.pairs = ranks, pairs
        self.known: dict[str, bytes] = {}
        self.pieces = regex.compile(SPLIT).findall
        self.words = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        words = [self.words(text) for text in texts]
        if len(self.known) >= MOST_WORDS:
            self.known.clear()
        self._learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, found)) for found in words]

    def _learn(self, words: set[str]) -> None:
        cut = {word: self.pieces(word) for word in words}
        ids: dict[str, bytes] = {}
        rest = []
        for piece in set().union(*cut.values()):
            if (rank := self.ranks.get(raw := piece.encode())) is not None:
                ids[piece] = array("i", [rank]).tobytes()
            elif len(raw) > LONG_PIECE:
                ids[piece] = array("i", merge_long(raw, self.ranks)).tobytes()
            else:
                rest.append(piece)
        ids.update(zip(rest, merge_all([piece.encode() for piece in rest], self.pairs)))
        self.known.update((word, b"".join([ids[piece] for piece in pieces])) for word, pieces in cut.items())


def encode(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text as (id, token_ids array<int>).

    NULL and empty texts have no tokens. Repeated rows are encoded each for itself, other
    columns are ignored, and an empty table gives an empty one.
    """
    ranks = read_ranks(ranks_path)
    # Plain data only: tasks can't load a class of this package from a broadcast value.
    shared = documents.sparkSession.sparkContext.broadcast((ranks, joined_pairs(ranks)))
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, joined = shared.value
        encoder = WordEncoder(ranks, Pairs(ranks, joined))
        for batch in batches:
            for part in slices(batch, text_column, 4 << 20):
                found = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.record_batch([part.column(0), ids], names=[id_column, "token_ids"])

    return documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, token_ids array<int>")


def decode(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes of every row's ``token_ids`` (NULL: none)."""
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
    shared = encoded.sparkSession.sparkContext.broadcast([tokens.get(i, b"") for i in range(max(tokens) + 1)])
    kind = encoded.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, ids.as_py() or ())) for ids in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=[id_column, "token_ids", "decoded"])

    return encoded.select(id_column, "token_ids").mapInArrow(run, f"`{id_column}` {kind}, token_ids array<int>, decoded binary")

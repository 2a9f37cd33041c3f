"""Packing: every token has its own place, ids equal the tokenizer's, and few tokens are wasted."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from mrrlens.llm.packing import nonnegative_least_squares, pack, plan, sequences, tokenised_pieces

from .rows import ODD_TEXTS, documents, random_texts


def check_plan(histogram, capacity):
    """Places of all pieces, as bins of (offset, length)."""
    bins = {}
    for run in plan(np.array(histogram), capacity):
        for i in range(run.count):
            bins.setdefault(run.sequence + i, []).append((run.offset, run.length))
    lengths = np.zeros(capacity + 1, int)
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
            lengths[length] += 1
        assert end <= capacity
    assert lengths.tolist() == list(histogram)
    assert sorted(bins) == list(range(len(bins)))
    return len(bins)


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_gapless_and_close_to_the_least(seed):
    rng = np.random.default_rng(seed)
    capacity = 512
    lengths = np.minimum(rng.lognormal(4 + seed / 4, 1, 5000).astype(int) + 1, capacity)
    least = max(-(-lengths.sum() // capacity), (lengths > capacity // 2).sum())
    assert check_plan(np.bincount(lengths, minlength=capacity + 1), capacity) <= 1.02 * least + 1


@pytest.mark.parametrize("counts", [{}, {1: 3}, {512: 4}, {511: 3, 1: 1}, {300: 7}, {256: 5, 1: 1000}])
def test_plan_of_few_lengths(counts):
    check_plan([counts.get(n, 0) for n in range(513)], 512)


def test_least_squares_recovers_repeat_counts():
    a = np.array([[1, 0, 2], [0, 1, 1], [1, 1, 0]], float)
    assert np.allclose(nonnegative_least_squares(a, a @ [3, 5, 2], rounds=20_000), [3, 5, 2], atol=0.05)


def test_every_token_has_its_place(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + random_texts(["Hello", " ", " ", "wörld", "don't", "12", "\n", "É", "é", "<|endoftext|>"], 200, 8, 60)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    ids = [[*e.ids, 1] for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    packed = pack(documents(spark, texts), path, capacity=64).cache()
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    found = [[] for _ in texts]
    for row in rows:
        assert row.start == len(found[row.doc_id]) == 64 * row.piece
        assert row.ids_crc32 == zlib.crc32(bytes(row.ids)) and row.length == len(row.ids) // 4
        found[row.doc_id] += np.frombuffer(bytes(row.ids), "<u4").tolist()
    assert found == ids
    whole = {r.sequence_id: bytes(r.ids) for r in sequences(packed).collect()}
    for row in rows:
        assert whole[row.sequence_id][4 * row.offset:4 * (row.offset + row.length)] == bytes(row.ids)
    assert sum(len(x) for x in whole.values()) == 4 * sum(map(len, ids))
    assert pack(documents(spark, []), path).count() == 0


def test_ids_are_written_and_shuffled_in_16_bits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = documents(spark, ["some words, and more", None, "Été à 12"])
    pieces = tokenised_pieces(texts, path, 4).collect()
    wide = {(r.doc_id, r.piece): np.frombuffer(bytes(r.ids), "<u4").tolist() for r in pack(texts, path, 4).collect()}
    assert {(r.doc_id, r.piece): np.frombuffer(bytes(r.ids), "<u2").tolist() for r in pieces} == wide and len(pieces) > 3

"""BPE against the public tokenizer library, and as an exact round trip."""

from __future__ import annotations

import os

import pytest

from mrrlens.llm.byte_bpe import Pairs, decode, encode, merge_all, merge_long, read_ranks

from .rows import ODD_TEXTS, documents, random_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [" ", "  ", "\n", "\u00a0", "\u3000", "\x1c", "the", "don't", "'LL", "über", "e\u0301", "12", "\u0663", "##", "\U0001f600", "日本", "a", "\t "]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_library_and_decode_to_the_text(spark, path):
    import tiktoken

    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    texts = ODD_TEXTS + random_texts(PARTS, 500, 2, 20) + ["<|endoftext|>"]
    rows = decode(encode(documents(spark, texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def merged_by_definition(piece, ranks):
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        at = min(found)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


def test_merging_many_pieces_or_a_long_one_follows_the_definition(path):
    ranks = read_ranks(path)
    pieces = [piece.encode() for piece in random_texts(["ab", "the", "ion", "q", "aaa", "\u00e9", "\u65e5"], 400, 1, 12) if piece]
    assert [list(memoryview(ids).cast("i")) for ids in merge_all(pieces, Pairs(ranks))] == [merged_by_definition(p, ranks) for p in pieces]
    assert merge_all([], Pairs(ranks)) == []
    long = b"".join(pieces[:60])
    assert len(long) > 100 and merge_long(long, ranks) == merged_by_definition(long, ranks)


def test_empty_table(spark, path):
    assert decode(encode(documents(spark, []), path), path).count() == 0

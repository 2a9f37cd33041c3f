"""License notices in texts, by an exact containment join of word sets.

Templates are the wording of known notices. A text is cut into overlapping blocks of words, and a
block holds a notice when enough of the template's distinct words occur in it. The distinct words
of all templates form a dictionary, ordered by how many texts of the corpus hold them, rarest
first. A block that holds ``least`` words of a template must hold one of the template's rarest
words, its prefix, so only blocks with a prefix word are looked at. A block with too few
dictionary words, or with too few left behind the first shared word, is dropped unseen; the rest
is counted exactly. Words that no template has can't change a result and are skipped at once.

The templates are parameters, so the dictionary is small and goes to every task, and texts are
never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_hashes import WordHasher, Words, slices, text_bytes

#: ASCII bytes that are neither letters nor digits stand between words.
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Words of a block; the next one starts half a block later, so a template may have half as many.
BLOCK = 128


class Template(NamedTuple):
    """Wording of a notice. A ``phrase`` counts only where its words stand together in this order."""

    label: str
    text: str
    least: float = 0.8
    phrase: bool = False


#: Names of licenses that are notices by themselves.
NAMES = (
    Template("gpl", "gnu general public license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("cc-by", "cc by", 1.0, True),
    Template("mit", "mit license", 1.0, True),
)
#: First sentences of common licenses and of the notices that they ask for.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                    "documentation files, to deal in the Software without restriction"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                    "following conditions are met"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                    "License as published by the Free Software Foundation"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    Template("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike International License", 0.95),
)


class Dictionary:
    """Templates as sets of word ranks, with the index of their prefixes.

    ``texts_with`` gives the number of texts that hold each word of ``known``.
    """

    def __init__(self, templates: Sequence[Template], known: np.ndarray | None = None, texts_with: np.ndarray | None = None):
        hasher = WordHasher(BREAKS)
        split = [hasher.words(*text_bytes(pa.array([t.text]))).hash for t in templates]
        if any(not 0 < len(words) <= BLOCK // 2 for words in split) or any(not 0 < t.least <= 1 for t in templates):
            raise ValueError(f"a template needs 1 to {BLOCK // 2} words and a share above 0, up to 1")
        self.templates = templates
        self.known = np.unique(np.concatenate(split)) if known is None else known
        counts = np.zeros(len(self.known), np.int64) if texts_with is None else texts_with
        self.rank = np.empty(len(self.known), np.int64)
        self.rank[np.lexsort((self.known, counts))] = np.arange(len(self.known))
        self.order = [self.ranks(words) for words in split]
        sets = [np.unique(ranks) for ranks in self.order]
        self.size = np.array([len(s) for s in sets])
        self.least = np.array([math.ceil(t.least * len(s) - 1e-9) for t, s in zip(templates, sets)])
        self.holds = np.zeros((len(templates), len(self.known)), bool)
        prefixes = []
        for t, own in enumerate(sets):
            self.holds[t, own] = True
            prefixes += [(rank, t, place) for place, rank in enumerate(own[:len(own) - self.least[t] + 1])]
        self.prefixes = np.array(sorted(prefixes))  # word, template, place in the template's set

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each word by rarity, -1 for words that no template has."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.rank[at], -1)

    def notices(self, words: Words, place: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every (row, first word of the block, template, share of its words) that meets a threshold.

        ``place`` is each word's place in its text.
        """
        ranks = self.ranks(words.hash)
        hit = np.flatnonzero(ranks >= 0)
        step = BLOCK // 2
        later = hit[place[hit] >= step]  # these words also lie in the second half of the block before
        row, number = np.r_[words.row[hit], words.row[later]], np.r_[place[hit] // step, place[later] // step - 1]
        if not len(row):
            return row, row, row, row
        row, number, rank = _distinct(row, number, np.r_[ranks[hit], ranks[later]], len(self.known))
        starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (number[1:] != number[:-1])])
        size = np.diff(np.r_[starts, len(row)])
        block = np.repeat(np.arange(len(starts)), size)

        first, last = (np.searchsorted(self.prefixes[:, 0], rank, side) for side in ("left", "right"))
        entry, within = _ranges(last - first)
        shared = self.prefixes[first[entry] + within]
        pair = block[entry] * len(self.templates) + shared[:, 1]
        pair, at = np.unique(pair, return_index=True)  # the first, rarest shared word of each pair
        entry, template, behind = entry[at], shared[at, 1], self.size[shared[at, 1]] - shared[at, 2]
        in_block = block[entry]
        fits = np.minimum(behind, starts[in_block] + size[in_block] - entry) >= self.least[template]
        in_block, template = in_block[fits], template[fits]

        pair, within = _ranges(size[in_block])
        common = np.bincount(pair, self.holds[template[pair], rank[starts[in_block[pair]] + within]], len(in_block))
        found = common >= self.least[template]
        in_block, template = in_block[found], template[found]
        return row[starts[in_block]], number[starts[in_block]] * step, template, common[found] / self.size[template]


def _ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each range and place within it, for ranges of the given lengths laid end to end."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - (np.cumsum(lengths) - lengths)[owner]


def _distinct(row: np.ndarray, number: np.ndarray, rank: np.ndarray, ranks: int) -> tuple[np.ndarray, ...]:
    """Distinct (row, number, rank) in order."""
    numbers = int(number.max()) + 1
    key = np.unique((row * numbers + number) * ranks + rank)
    return key // ranks // numbers, key // ranks % numbers, key % ranks


def _phrase_places(order: np.ndarray, ranks: np.ndarray, words: Words, firsts: np.ndarray, row: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Indexes of words where a phrase starts, within the blocks (row, start)."""
    ends = np.r_[firsts[1:], len(ranks)]
    begin = firsts[row] + start
    owner, within = _ranges(np.minimum(begin + BLOCK, ends[row]) - begin)
    at = np.unique(begin[owner] + within)
    at = at[ranks[at] == order[0]]
    for i, rank in enumerate(order[1:], 1):
        at = at[at + i < len(ranks)]
        at = at[(ranks[at + i] == rank) & (words.row[at + i] == words.row[at])]
    return at


def _placed(hasher: WordHasher, column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a text column, each row's first word, and each word's place in its text."""
    words = hasher.words(*text_bytes(column))
    firsts = np.searchsorted(words.row, np.arange(len(column)))
    return words, firsts, np.arange(len(words.row)) - firsts[words.row]


def build_dictionary(documents: DataFrame, templates: Sequence[Template]) -> Dictionary:
    """The templates' words in order of the number of ``documents`` that hold them."""
    known = Dictionary(templates).known

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(BREAKS), np.zeros(len(known), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = hasher.words(*text_bytes(part.column(0)))
                at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
                hit = known[at] == words.hash
                total += np.bincount(np.unique(words.row[hit] * len(known) + at[hit]) % len(known), minlength=len(known))
        yield pa.record_batch([pa.array(np.arange(len(known))), pa.array(total)], names=["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    texts_with = np.zeros(len(known), np.int64)
    for word, n in counts.collect():  # one row for each word of the templates
        texts_with[word] = n
    return Dictionary(templates, known, texts_with)


def find_licenses(documents: DataFrame, templates: Sequence[Template] = (*NAMES, *NOTICES)) -> DataFrame:
    """License notices of every text, as (doc_id, n_words, n_names, first_word, last_word, names, labels, score).

    ``n_names`` counts the places of phrases, ``first_word`` and ``last_word`` are the first and
    last of them, by words from 0 (NULL without any), ``names`` their distinct labels and
    ``labels`` those of all notices, sorted. ``score`` is the largest share of a notice's words in
    one block, 0 without a notice. NULL counts as an empty text, repeated rows each return a row,
    other columns are ignored, and an empty table gives an empty one. Words are told apart by
    64-bit hashes.
    """
    dictionary = build_dictionary(documents, templates)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BREAKS)
        for batch in batches:
            for part in slices(batch, "text"):
                words, firsts, place = _placed(hasher, part.column(1))
                rows = part.num_rows
                row, start, template, share = dictionary.notices(words, place)
                ranks = dictionary.ranks(words.hash)
                n_names, score = np.zeros(rows, np.int64), np.zeros(rows)
                first, last = np.full(rows, np.iinfo(np.int64).max), np.full(rows, -1)
                names, labels = [set() for _ in range(rows)], [set() for _ in range(rows)]
                for t in np.unique(template).tolist():
                    of_template, label = template == t, templates[t].label
                    in_rows, shares = row[of_template], share[of_template]
                    if templates[t].phrase:
                        at = _phrase_places(dictionary.order[t], ranks, words, firsts, in_rows, start[of_template])
                        in_rows, shares = words.row[at], 1.0
                        n_names += np.bincount(in_rows, minlength=rows)
                        np.minimum.at(first, in_rows, place[at])
                        np.maximum.at(last, in_rows, place[at])
                    np.maximum.at(score, in_rows, shares)
                    for i in np.unique(in_rows).tolist():
                        labels[i].add(label)
                        if templates[t].phrase:
                            names[i].add(label)
                text = lambda sets: pa.array([sorted(s) for s in sets], pa.list_(pa.string()))
                yield pa.record_batch(
                    [part.column(0), pa.array(np.bincount(words.row, minlength=rows)), pa.array(n_names), pa.array(first, mask=last < 0),
                     pa.array(last, mask=last < 0), text(names), text(labels), pa.array(score)],
                    names=["doc_id", "n_words", "n_names", "first_word", "last_word", "names", "labels", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, n_names bigint, first_word bigint, last_word bigint, names array<string>, labels array<string>, score double")

"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

from mrrlens.llm import near_duplicates
from mrrlens.llm.near_duplicates import group_near_duplicates, without_near_duplicates

from .rows import ODD_TEXTS, documents


def plain(texts):
    """(shingles, smallest linked index) per text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def near_copies(seed):
    """Invented texts: copies with a few changed words, and a passage that many texts share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=int(2 ** rng.uniform(0, 9)))
        if rng.random() < 0.4:
            base += passage
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 35))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy[rng.randint(0, len(copy) // 12):]))
    return texts


def test_groups_equal_comparing_all_pairs(spark):
    texts = ODD_TEXTS + near_copies(1) + near_copies(2) + ["A b C", "a B c", "a  b"]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(documents(spark, texts)).collect()}
    expected = plain(texts)
    assert len({g for _, g in expected}) < len(texts) - 50
    assert [rows[i] for i in range(len(texts))] == expected


def test_short_texts_and_copies_near_the_threshold(spark):
    """Invented texts: hundreds of 8 to 30 words, and one text with so many changes that half of its copies just miss each other."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(150):
        base = rng.choices(words, k=rng.randint(8, 30))
        texts += [" ".join(base), " ".join(base + ["more"]), " ".join(base[1:])]
    long = rng.choices(words, k=140)
    for _ in range(120):
        copy = list(long)
        for at in rng.sample(range(140), rng.randint(2, 6)):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == plain(texts)


def test_one_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", "other", None, None])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_short_texts_whose_shingles_share_one_block_are_linked(spark):
    text = "w0 w85 w76 w30 w92 w3 w86 w76"  # all four shingles fall into the same block
    rows = group_near_duplicates(documents(spark, [text, text + " more"])).collect()
    assert {(r.n_shingles, r.component_id) for r in rows} == {(4, 0), (5, 0)}


def test_copies_that_just_miss_each_other_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Invented texts: copies of one text, most of them with too many changes to be similar to each other."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    long = rng.choices(words, k=150)
    texts = []
    for _ in range(400):
        copy = list(long)
        for at in rng.sample(range(150), rng.randint(1, 6)):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    compared, similar = [], near_duplicates.similar

    def counted(pairs, sets):
        compared.append(pairs.count())
        return similar(pairs, sets)

    monkeypatch.setattr(near_duplicates, "similar", counted)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == plain(texts)
    assert compared[-1] < 3 * len(texts)

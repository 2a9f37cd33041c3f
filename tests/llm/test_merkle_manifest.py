"""The Merkle manifest against building and checking the trees in plain Python."""

from __future__ import annotations

import hashlib

from mrrlens.llm.merkle_manifest import check_copies

from .rows import ODD_TEXTS

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, copy string, leaf string, proof string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """Top of a tree and each leaf's siblings by level as (left, right)."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i:i + 16] for i in range(0, len(leaves), 16)]
    top, above = tree([sha("".join(run)) for run in runs])
    return top, [[("".join(run[:i]), "".join(run[i + 1:]))] + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def plain(rows):
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots, found = [], []
    for source in sources:
        own = sorted((row for row in rows if row[1] == source), key=lambda row: (row[0], leaf(*row[:5])))
        subroot, proofs = tree([leaf(*row[:5]) for row in own])
        subroots.append(subroot)
        found.append((subroot, own, proofs))
    root, upper = tree(subroots)
    results = []
    for (subroot, own, proofs), above in zip(found, upper):
        for row, proof in zip(own, proofs):
            node = leaf(*row[:4], row[5])
            for left, right in proof + above:
                node = sha(left + node + right)
            results.append((row[0], leaf(*row[:5]), subroot, root, tuple(proof + above), node, node == root))
    return results


def check(spark, rows):
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    found = [(r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof)), r.folded_root, r.verified) for r in check_copies(table, "copy").collect()]
    assert sorted(found) == sorted(plain(rows))
    return found


def test_trees_of_many_sizes(spark):
    """Made-up documents; the copies of every third one are changed. There are more sources than slots."""
    rows = []
    for source, size in (("b", 300), ("a", 17), ("", 16), ("ü", 2), (None, 40), ("\U0001f600", 1), *((f"B{i}", 1) for i in range(14))):
        rows += [(len(rows) + i, source, None if i % 7 == 0 else "en", i, f"Text {i}", f"Text {i}" if i % 3 else f"text {i}") for i in range(size)]
    rows += [(i, "odd", "de", i, text, text) for i, text in enumerate(ODD_TEXTS, len(rows))]
    rows += [(1, "again", "en", 1, "x", "x")] * 3 + [(1, "again", "en", 1, "y", None), (2, "again", "en", 1, "z", "z")]
    found = check(spark, rows)
    assert 0 < sum(r[6] for r in found) < len(found)


def test_single_document_and_empty_table(spark):
    assert check(spark, [(5, None, None, None, None, None)])[0][6]
    assert check_copies(spark.createDataFrame([], SCHEMA), "copy").count() == 0

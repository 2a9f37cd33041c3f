"""A Merkle tree over a corpus: one digest for all of it, and a proof for every document.

Every source has a tree of its own, and the digests of the sources are the leaves of one more
tree. A node's children lie in up to ``FANOUT`` slots: conditional aggregates spread them into one
column per slot, joining the columns gives the text that is hashed, and leaving out a child's own
column gives its siblings. A tree is built upwards, one shuffle of a sixteenth of the nodes per
level. The siblings are then handed down from the root, so that a document meets its whole proof
in the row of its own run and no proof is shuffled for a single document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stash
from .numbering import numbered

FANOUT = 16
#: What a document's digest covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_SLOTS = [f"slot_{i}" for i in range(FANOUT)]
_STEP = "struct<left:string,right:string>"


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def document_digest(**replaced: str) -> Column:
    """Digest of a document; ``replaced`` names other columns to read, such as ``text="copy"``.

    Every value stands behind its number of bytes, and NULL is a dash, so that no two different
    documents give the same text to hash.
    """
    def field(name: str) -> Column:
        value = F.col(f"`{replaced.get(name, name)}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(F.concat(*map(field, LEAF_COLUMNS)))


def _build(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Runs of siblings of every level, and each tree's top node.

    ``nodes`` has tree, place, total (nodes of the tree) and node, a struct with a digest;
    ``most`` is the largest total.
    """
    levels, tops = [], nodes.filter("total = 1").select("tree", F.col("node.digest").alias("top"))
    while most > 1:
        slot = F.col("place") % FANOUT
        runs = stash(nodes.filter("total > 1").groupBy(
            "tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("total") / FANOUT).alias("total")).agg(
            *[F.max(F.when(slot == i, F.col("node"))).alias(name) for i, name in enumerate(_SLOTS)]), "merkle_runs")
        levels.append(runs)
        nodes = runs.select("tree", "place", "total", F.struct(
            digest(F.concat_ws("", *[f"{name}.digest" for name in _SLOTS])).alias("digest")).alias("node"))
        tops = tops.union(nodes.filter("total = 1").select("tree", F.col("node.digest").alias("top")))
        most = -(-most // FANOUT)
    return levels, tops


def _prove(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, place, node, *carried, proof) for the leaves of all trees of more than one leaf.

    ``tops`` has tree, proof (of the tree's top node) and any columns to carry down. A proof lists
    the siblings to the left and right of each node on the way up, as joined digests.
    """
    carried = [c for c in tops.columns if c != "tree"]
    above = None
    for runs in reversed(levels):
        placed = runs.filter("total = 1").join(tops, "tree")
        if above is not None:
            placed = placed.unionByName(runs.filter("total > 1").join(above.drop("node"), ["tree", "place"]))
        digests = F.array(*[F.col(f"{name}.digest") for name in _SLOTS])
        children = placed.select("tree", "place", *carried, digests.alias("run"), F.posexplode(F.array(*_SLOTS)).alias("slot", "node")).filter("node is not null")
        side = lambda first, length: F.array_join(F.slice("run", first, length), "")
        step = F.struct(side(F.lit(1), F.col("slot")).alias("left"), side(F.col("slot") + 2, F.lit(FANOUT)).alias("right"))
        above = children.select("tree", (F.col("place") * FANOUT + F.col("slot")).alias("place"), "node",
                                *[c for c in carried if c != "proof"], F.concat(F.array(step), "proof").alias("proof"))
    return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def check_copies(documents: DataFrame, copy: str = "text") -> DataFrame:
    """Digest, proof and check of every document, as (doc_id, leaf, subroot, root, proof, folded_root, verified).

    The trees are built from ``documents``: leaves ascend by doc_id within a source, sources by
    name with NULL first. ``copy`` names the column with each text as it was read back from
    another copy of the corpus; ``folded_root`` is the root that this text leads to, and
    ``verified`` tells whether it is the right one. NULL in any column is a value of its own, other columns are
    ignored. Repeated ids are ordered by their digests and each gets a row; an empty table
    gives an empty one.
    """
    leaf = document_digest()
    read_back = F.when(F.col(f"`{copy}`").eqNullSafe(F.col("text")), F.col("leaf")).otherwise(document_digest(text=copy))
    # The tree's name sorts like the source, with NULL first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = documents.withColumn("leaf", leaf).select(tree.alias("tree"), "doc_id", "leaf", read_back.alias("copy"))
    leaves = numbered(leaves, [F.col("doc_id"), F.col("leaf")], "tree").select(
        "tree", F.col("number").alias("place"), "total", F.struct(F.col("leaf").alias("digest"), "doc_id", "copy").alias("node"))

    levels, subroots = _build(leaves, leaves.agg(F.max("total")).first()[0] or 0)
    subroots = numbered(subroots, [F.col("tree")]).select(
        F.lit("").alias("tree"), F.col("number").alias("place"), "total",
        F.struct(F.col("top").alias("digest"), F.col("tree").alias("source")).alias("node"))
    upper, root = _build(subroots, subroots.agg(F.max("total")).first()[0] or 0)

    unproved = F.array().cast(f"array<{_STEP}>").alias("proof")
    named = [F.col("node.source").alias("tree"), F.col("node.digest").alias("subroot")]
    root = root.select("tree", F.col("top").alias("root"), unproved)
    if upper:
        tops = _prove(upper, root).select(*named, "root", "proof")
    else:  # a single source: its digest is the root
        tops = subroots.join(root, "tree").select(*named, "root", "proof")
    tops = stash(tops, "merkle_tops")
    kept = ["node", "subroot", "root", "proof"]
    proved = leaves.filter("total = 1").join(tops, "tree").select(*kept)
    if levels:
        proved = proved.union(_prove(levels, tops).select(*kept))
    found = proved.select("node.doc_id", F.col("node.digest").alias("leaf"), "subroot", "root", "proof",
                          folded(F.col("node.copy"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))

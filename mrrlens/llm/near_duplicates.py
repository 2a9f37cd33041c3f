"""Groups of near-duplicate documents by an exact similarity join on word shingles.

Documents with the same set of shingles form one class; the join works on classes. It rests on
parity sketches. The shingles of a set are dealt over blocks by their hash, and each block keeps
the XOR of its shingles' hashes. A shingle that only one of two sets holds can change one block,
so the number of differing blocks is at most the symmetric difference of the sets. Similar sets
differ in few shingles; with more blocks than that, some blocks must be equal (pigeonhole). Sets
are sketched per band of sizes, once more in the next band if they can have partners there.

Equal blocks are found by a shuffle on their values. A class whose partners must share more
blocks with it than it shares with anyone is dropped. The others keep just enough of their rarest
shared blocks to meet every partner, so that passages found in many documents hardly count. Each
class is then compared exactly with the first class in its blocks. After these links are joined
up, the classes in blocks that still hold several groups meet around the largest of these groups.
There each is described by its differences from what most of them have in common. Classes with few
differences are linked through the one with the fewest. Others can only be similar to classes with
which they share many of their differences, and are compared with those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import stash
from .word_hashes import WordHasher, mixed, shingles, slices, text_bytes

#: Upper ends of the size bands: partners of a set lie in its own band or the next. Sets of up to
#: 3 shingles have no similar set but their equals.
BANDS = [4]
while BANDS[-1] < 1 << 40:
    BANDS.append(BANDS[-1] * 5 // 4)
#: Blocks per band: the largest symmetric difference of similar sets is 2/9 of the band's end.
BLOCKS = [-(-end * 23 // 90) + min(end, 10) for end in BANDS]
#: Sketches leave a task in packets of about so many blocks.
_PACKET = 1 << 20


class Sketches:
    """Sizes, classes and parity sketches of the texts of an Arrow batch's part."""

    def __init__(self, hasher: WordHasher, column: pa.Array):
        rows = len(column)
        self.row, self.hash = shingles(hasher.words(*text_bytes(column)), rows)
        self.size = np.bincount(self.row, minlength=rows)
        first = np.searchsorted(self.row, np.arange(rows))
        total = np.r_[np.uint64(0), np.cumsum(mixed(self.hash + np.uint64(1)))]
        self.node = mixed(total[first + self.size] - total[first] + self.size.astype(np.uint64)).view(np.int64)

    def blocks(self, up: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block values with their rows, and how many of them each row shares with any partner.

        up: 0 for the band of a row's size, 1 for the next. The lowest bit of a value is that of
        its band. A row that takes no part needs 0. Empty blocks are left out: similar sets differ in
        no more blocks than shingles, so they still share a filled one, unless the shingles of both
        crowd into that few blocks. Such rare sets add each of their shingles as a value.
        """
        band = np.searchsorted(BANDS, self.size) + up
        count = np.array(BLOCKS)[band]
        end = np.array(BANDS)[band]
        largest = np.minimum(self.size * 5 // 4, end)
        takes_part = (self.size > 3) & (largest > end * 4 // 5 if up else True) & (self.size + largest >= 9)
        used = takes_part[self.row]
        row, hashes = self.row[used], self.hash[used]
        block = (hashes >> np.uint64(18)) * count[row].astype(np.uint64) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (block[1:] != block[:-1])]) if len(row) else row
        parity = np.bitwise_xor.reduceat(mixed(hashes), starts) if len(row) else hashes
        filled = np.bincount(row[starts], minlength=len(count))
        differing = (self.size + largest) // 9
        crowded = (takes_part & (filled <= differing))[row]
        row, block, parity = (np.r_[x, y] for x, y in (
            (row[starts], row[crowded]), (block[starts], np.full(crowded.sum(), 1 << 31, np.uint64)), (parity, mixed(hashes[crowded]))))
        band = band.astype(np.uint64)
        value = mixed(parity ^ mixed((band[row] << np.uint64(32)) + block)) & ~np.uint64(1) | band[row] & np.uint64(1)
        return value.view(np.int64), row, np.where(takes_part, np.maximum(filled - differing, 1), 0)


def document_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, node, need_0, need_1): the class of each document, NULL without words.

    ``need_b`` is the number of blocks that it shares with any partner in the band of parity b.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in slices(batch, "text"):
                sketches = Sketches(hasher, part.column(1))
                parity = np.searchsorted(BANDS, sketches.size) % 2
                own, up = sketches.blocks(0)[2], sketches.blocks(1)[2]
                yield pa.record_batch([part.column(0), pa.array(sketches.size), pa.array(sketches.node, mask=sketches.size == 0),
                                       pa.array(np.where(parity == 0, own, up)), pa.array(np.where(parity == 1, own, up))],
                                      names=["doc_id", "n_shingles", "node", "need_0", "need_1"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, node bigint, need_0 bigint, need_1 bigint")


def shared_blocks(documents: DataFrame) -> DataFrame:
    """(value, node, holders): blocks that several classes have in common.

    Blocks travel packed, one row for many of them, which costs a tenth of a row for each.
    """
    buckets = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, values, nodes, seen, held = WordHasher(), [], [], set(), 0

        def packets() -> pa.RecordBatch:
            value, node = np.concatenate(values), np.concatenate(nodes)
            bucket = (value.view(np.uint64) >> np.uint64(8)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            value, node = value[order], node[order]
            cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            return pa.record_batch([pa.array(range(buckets), pa.int32()), cut(value), cut(node)], names=["bucket", "value", "node"])

        for batch in batches:
            for part in slices(batch, "text"):
                sketches = Sketches(hasher, part.column(0))
                new = np.array([n not in seen and not seen.add(n) for n in sketches.node.tolist()], bool)  # one copy of each class
                for up in (0, 1):
                    value, row, _ = sketches.blocks(up)
                    values.append(value[new[row]])
                    nodes.append(sketches.node[row[new[row]]])
                    held += len(values[-1])
                if held >= _PACKET:
                    yield packets()
                    values, nodes, held = [], [], 0
                    seen.clear()
        if held:
            yield packets()

    def meet(packets: pa.Table) -> pa.Table:
        value, node = (np.frombuffer(b"".join(packets.column(c).to_pylist()), np.int64) for c in ("value", "node"))
        order = np.lexsort((node, value))
        value, node = value[order], node[order]
        if len(value):
            own = np.r_[True, (value[1:] != value[:-1]) | (node[1:] != node[:-1])]
            value, node = value[own], node[own]
            starts = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
            holders = np.diff(np.r_[starts, len(value)])
            holders = np.repeat(holders, holders)
            value, node, holders = value[holders > 1], node[holders > 1], holders[holders > 1]
        else:
            holders = value
        return pa.table({"value": value, "node": node, "holders": holders})

    return (documents.select("text").mapInArrow(deal, "bucket int, value binary, node binary").groupBy("bucket")
            .applyInArrow(meet, "value bigint, node bigint, holders bigint"))


def shingle_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, set) for classes ``wanted`` as (set_id, node), each read from its document ``set_id``."""
    texts = documents.select("doc_id", "text").join(wanted, documents["doc_id"] == wanted["set_id"]).select("node", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in slices(batch, "text"):
                sketches = Sketches(hasher, part.column(1))
                ends = np.r_[0, np.cumsum(sketches.size)].astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(sketches.hash.astype(np.int64)))
                found = pa.record_batch([part.column(0), sets], names=["node", "set"])
                yield found.filter(pa.array(sketches.node == part.column(0).to_numpy()))  # ids may repeat with other texts

    return texts.mapInArrow(run, "node bigint, set array<bigint>")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are at least 80 % similar, exactly."""
    of = lambda side: sets.select(F.col("node").alias(side), F.col("set").alias(f"set_{side}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(of("b"), "b").join(of("a"), "a")
            .filter(100 * common >= 80 * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))


def meetings(blocks: DataFrame) -> DataFrame:
    """(meeting, node, component): where classes of different components in ``blocks`` (value, node, component) meet.

    The classes of a block meet at the largest component in it, so that a large group of near copies
    is one meeting, however many blocks it has.
    """
    several = blocks.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("value")
    blocks = stash(blocks.join(several, "value"), "near_duplicate_open_blocks")
    sizes = blocks.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    largest = blocks.join(sizes, "component").groupBy("value").agg(F.max(F.struct("size", "component")).alias("largest"))
    return blocks.join(largest, "value").select(F.col("largest.component").alias("meeting"), "node", "component").distinct()


def differences(met: DataFrame, sets: DataFrame) -> DataFrame:
    """(meeting, node, component, others, x) of all classes in ``met``.

    ``others`` are the shingles in which a class differs from those that more than half of its meeting
    hold; ``x`` is 9 times their number less the size of the class's set.
    """
    met = stash(met, "near_duplicate_meetings")
    with_sets = met.join(sets, "node")
    size = met.groupBy("meeting").agg(F.count(F.lit(1)).alias("size"))
    common = (with_sets.select("meeting", F.explode("set").alias("shingle")).groupBy("meeting", "shingle").agg(F.count(F.lit(1)).alias("holders"))
              .join(size, "meeting").filter("2 * holders > size").groupBy("meeting").agg(F.collect_list("shingle").alias("common")))
    both = with_sets.join(common, "meeting", "left").withColumn("common", F.coalesce("common", F.array().cast("array<bigint>")))
    others = F.concat(F.array_except("set", "common"), F.array_except("common", "set"))
    return both.select("meeting", "node", "component", F.size("set").alias("n"), others.alias("others")).select(
        "meeting", "node", "component", "others", (9 * F.size("others") - F.col("n")).alias("x"))


def links_across(met: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) between components in ``met``, and pairs (a, b) that are still to be compared.

    Two sets are similar if they differ in at most a ninth of their sizes' sum. They differ in no more
    than their differences from the common shingles together, so x_a + x_b <= 0 makes a link. All
    classes with such a partner have one in the class with the least x. Any other similar pair shares at
    least (x_a + x_b) / 18 of its differences. Sorted from rare to frequent, the first that two classes share
    has the rest behind it in both, so it stands early.
    """
    each = stash(differences(met, sets), "near_duplicate_differences")
    centre = each.groupBy("meeting").agg(F.min(F.struct("x", "node")).alias("centre"), F.max("x").alias("most"), F.count(F.lit(1)).alias("size"))
    each = each.join(centre.select("meeting", "most", "size", F.col("centre.x").alias("least"), F.col("centre.node").alias("centre")), "meeting")
    links = each.filter("x + least <= 0 and node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b"))

    apart = each.filter("most + least > 0 and size > 2").select("meeting", "node", "component", "x", "least", F.explode("others").alias("shingle"))
    repeated = apart.groupBy("meeting", "shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    ranked = (apart.join(repeated, ["meeting", "shingle"]).groupBy("meeting", "node", "component", "x", "least")
              .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
              .select("*", F.size("shared").alias("size"), F.posexplode("shared").alias("place", "at"))
              .select("meeting", "node", "component", "x", "least", (F.col("size") - F.col("place")).alias("left"), F.col("at.shingle").alias("shingle"))
              .filter("18 * left >= x + least"))
    # one of the two is not linked to the centre, so its x is above -least
    a, b = (side.select("meeting", "shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "component", "x", "least", "left")])
            for x, side in (("a", ranked.filter("x + least > 0")), ("b", ranked.filter("18 * left >= x + abs(least)"))))
    pairs = a.join(b, ["meeting", "shingle"]).filter(
        "component_a != component_b and 18 * least(left_a, left_b) >= x_a + x_b and (x_b + least_b <= 0 or node_a < node_b)")
    return links, pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b), as (node, component), the component's smallest node.

    Alternates large-star and small-star steps, each a join on the smallest neighbour, and writes
    the edges to the work folder after each pair of steps.
    """
    edges = stash(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a != b")
        edges = stash(small.distinct(), "components")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): near-duplicate groups of all documents.

    Words are runs without ASCII white space, A-Z in lower case; a document's set holds its
    distinct 5-word shingles, or its whole sequence if it has fewer words. Two documents link
    from 80 % Jaccard similarity, and ``component_id`` is the smallest id that a document reaches
    over links. Documents without words (NULL and empty texts too) link with nothing. Repeated
    rows each return a row; other columns are ignored; an empty table gives an empty one. Shingles
    are told apart by 50 bits of hash within a pair, classes by 64 bits.
    """
    classes = stash(document_classes(documents), "near_duplicate_classes")
    nodes = classes.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("set_id"), F.max("need_0").alias("need_0"), F.max("need_1").alias("need_1"))
    shared = (shared_blocks(documents).groupBy("node", F.col("value").bitwiseAND(1).alias("band"))
              .agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("blocks")).join(nodes, "node"))
    need = F.when(F.col("band") == 0, F.col("need_0")).otherwise(F.col("need_1"))
    spare = F.size("blocks") - need  # so many rare blocks may be shared with others only
    kept = stash(shared.filter((need > 0) & (spare >= 0)).select(
        "node", "set_id", F.explode(F.slice("blocks", F.lit(1), (spare + 1).cast("int"))).alias("block")).select(
        "node", "set_id", F.col("block.value").alias("value")), "near_duplicate_blocks")
    sets = stash(shingle_sets(documents, kept.select("set_id", "node").distinct()), "near_duplicate_sets")

    first = kept.groupBy("value").agg(F.min("node").alias("a"))
    stars = kept.join(first, "value").filter("node != a").select("a", F.col("node").alias("b")).distinct()
    links = stash(similar(stars, sets), "near_duplicate_links")
    groups = connected(links)

    grouped = kept.join(groups, "node", "left").select("value", "node", F.coalesce("component", "node").alias("component"))
    across, rest = links_across(meetings(grouped), sets)
    groups = connected(links.union(across).union(similar(rest, sets)))

    classes = classes.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = classes.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return classes.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns."""
    kept = group_near_duplicates(documents).filter("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id"))
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")

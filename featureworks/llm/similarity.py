"""Connected classes of sets whose Jaccard similarity reaches a threshold.

Sets meet in buckets (they share a bucket's key). A bucket of m sets gives m - 1 candidate
pairs, each of its sets with one centre, not all pairs. Every candidate is confirmed on the
full sets, unless short marks of both sets already rule it out. Buckets of few sets that did not end
up in one class are then compared in all pairs by these marks. Larger ones get a further star with another
centre, which only reaches for sets of other classes. For sets that are still apart after the
last star, an exact join finds every link between classes, so that the star shape loses none. It
looks at what tells each set from a centre of its surroundings, not at what all sets there have in common:
two similar sets either both resemble the centre closely, or share one of their rarest differences from it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.llm.frames import if_small
from featureworks.llm.hashing import mixed
from featureworks.session import reliable_checkpoint

STARS = 2
BLOCK_NODES = 2000
FEW_NODES = 16  # buckets of so many nodes are compared in all pairs
MARK = [f"mark_{i}" for i in range(4)]
BROADCAST_BYTES = 32 << 20


def shared_buckets(entries: DataFrame) -> DataFrame:
    """The rows of ``entries`` whose bucket holds at least two different nodes, each node once a bucket."""
    def several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, passed = None, False  # the last row so far, and whether it has been passed on
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if last is None else [last, batch])
            bucket, node = (np.asarray(rows[c]) for c in ("bucket", "node"))
            place = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (node[1:] != node[:-1])]))
            same = bucket[place][1:] == bucket[place][:-1]
            keep = np.append(False, same) | np.append(same, False)
            held = last is not None and passed
            passed = bool(keep[-1]) or (held and len(place) == 1)
            keep[0] &= not held
            last = rows.slice(int(place[-1]), 1).combine_chunks().to_batches()[0]
            yield from rows.take(pa.array(place[keep])).combine_chunks().to_batches()

    return entries.repartition("bucket").sortWithinPartitions("bucket", "node").mapInArrow(several, entries.schema)


def set_marks(sets: DataFrame) -> DataFrame:
    """(node, mark): the number of members of each set (node, hashes), and 256 bits of which every member flips one."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.asarray(pc.binary_length(batch.column("hashes"))).astype(np.int64) // 8
            members = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), dtype=np.uint64)
            some, first = size > 0, np.cumsum(size) - size
            bits, part = np.uint64(1) << (members & np.uint64(63)), members >> np.uint64(6) & np.uint64(3)
            marks = np.zeros((len(MARK), len(size)), dtype=np.uint64)
            for i in range(len(MARK) if some.any() else 0):
                marks[i, some] = np.bitwise_xor.reduceat(np.where(part == i, bits, np.uint64(0)), first[some])
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(size), *map(pa.array, marks.view(np.int64))], ["node", "members", *MARK])

    found = sets.mapInArrow(marked, "node long, members long, " + ", ".join(f"{m} long" for m in MARK))
    return found.select("node", F.struct("members", *MARK).alias("mark"))


def marks_allow(percent: int) -> Column:
    """Whether the sets of ``mark`` and ``a_mark`` can be similar: marks differ in no more bits than their sets in members."""
    bits = sum((F.bit_count(F.col(f"mark.{m}").bitwiseXOR(F.col(f"a_mark.{m}"))) for m in MARK), F.lit(0))
    return bits * F.lit(100 + percent) <= (F.col("mark.members") + F.col("a_mark.members")) * F.lit(100 - percent)


def confirmed(pairs: DataFrame, sets: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with 100 * |A and B| >= percent * |A or B| on the full sets (node, hashes).

    Only sets of pairs that their ``marks`` allow are moved. Nodes are dealt out to blocks by hash. Each task gets the pairs between two blocks and
    every set that these name once, however many pairs it is in.
    """
    blocks = max(1, math.ceil(sets.count() / BLOCK_NODES))

    def block(node: str) -> Column:
        return F.pmod(F.xxhash64(F.lit("block"), node), F.lit(blocks)).cast("int")

    likely = pairs.join(marks.select(F.col("node").alias("a"), F.col("mark").alias("a_mark")), "a").join(
        marks.select(F.col("node").alias("b"), "mark"), "b").where(marks_allow(percent))
    dealt = reliable_checkpoint(likely.select("a", "b", block("a").alias("left"), block("b").alias("right")), "pairs")
    named = dealt.select(F.col("left").alias("i"), F.col("right").alias("j"), F.explode(F.array("a", "b")).alias("node")).distinct()

    def similar(table: pa.Table, own: pa.Table) -> pa.Table:
        table, own = table.select(["a", "b"]).sort_by("a"), own.sort_by("node")
        node, size = np.asarray(own["node"]), np.asarray(pc.binary_length(own["hashes"])).astype(np.int64) // 8
        body, first = np.frombuffer(b"".join(own["hashes"].to_pylist()), dtype=np.uint64), np.cumsum(size) - size
        x, y = (np.searchsorted(node, np.asarray(table[c])) for c in "ab")
        keep = np.zeros(len(x), dtype=bool)
        for start in np.flatnonzero(np.diff(x, prepend=-1)):
            end = int(np.searchsorted(x, x[start], side="right"))
            one = body[first[x[start]] : first[x[start]] + size[x[start]]]
            for at in range(int(start), end, 512):
                others = y[at : min(end, at + 512)]
                ends = np.cumsum(size[others])
                values = body[np.arange(int(ends[-1])) + np.repeat(first[others] - ends + size[others], size[others])]
                hits = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
                common = np.diff(np.concatenate([[0], np.cumsum(hits)])[ends], prepend=0)
                keep[at : at + len(others)] = 100 * common >= percent * (len(one) + size[others] - common)
        return table.filter(pa.array(keep))

    return dealt.groupBy("left", "right").cogroup(named.join(sets, "node").groupBy("i", "j")).applyInArrow(similar, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Each linked node with its class, the smallest node that it reaches (node, class).

    In turns, every node hands its larger and then its smaller neighbours over to the smallest
    node it knows, until only stars around the smallest node of each class are left.
    """
    links = reliable_checkpoint(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                                .where("u <> v").distinct(), "links")
    state = None
    while True:
        both = links.select("u", "v").union(links.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v").distinct()
        large = reliable_checkpoint(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u")
        links = reliable_checkpoint(small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                                    .union(least.select("u", F.col("least").alias("v"))).distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("class")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("class")).distinct())
        state = now


def surroundings(rows: DataFrame) -> DataFrame:
    """(node, class, area, centre) for all nodes of ``rows`` (bucket, node, class).

    Nodes that buckets connect, directly or over others, are in one area. Its centre is a node of its largest class.
    """
    hubs = rows.groupBy("bucket").agg(F.min("node").alias("b"))
    areas = components(rows.join(hubs, "bucket").select(F.col("node").alias("a"), "b")).select("node", F.col("class").alias("area"))
    placed = reliable_checkpoint(rows.select("node", "class").distinct().join(if_small(areas), "node"), "areas")
    centres = placed.groupBy("area", "class").agg(F.count("*").alias("nodes"), F.min("node").alias("one")).groupBy("area").agg(
        F.max_by("one", F.struct("nodes", "one")).alias("centre"))
    return placed.join(if_small(centres), "area")


def differences(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, size, centre, centre_size, members) for nodes with a ``centre``: the members that only one of both sets has.

    Members are given as keys that differ between areas.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for own, centre, area in zip(*(batch.column(c).to_pylist() for c in ("hashes", "centre_hashes", "area"))):
                own, centre = np.frombuffer(own, dtype=np.uint64), np.frombuffer(centre, dtype=np.uint64)
                found.append(mixed(np.setxor1d(own, centre, assume_unique=True) ^ np.uint64(area % (1 << 64))).view(np.int64))
                sizes.append((len(own), len(centre)))
            ends = np.cumsum([0, *map(len, found)])
            members = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int64)])))
            own, centre = np.array(sizes, dtype=np.int32).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(own), batch.column("centre"), pa.array(centre), members],
                                             ["node", "size", "centre", "centre_size", "members"])

    centres = reliable_checkpoint(placed.select("centre").distinct().join(sets, F.col("centre") == F.col("node")).select(
        "centre", F.col("hashes").alias("centre_hashes")), "centres")
    wide = centres.agg(F.sum(F.octet_length("centre_hashes"))).first()[0] or 0
    both = placed.select("node", "area", "centre").join(sets, "node").join(F.broadcast(centres) if wide <= BROADCAST_BYTES else centres, "centre")
    return both.select("node", "area", "centre", "hashes", "centre_hashes").mapInArrow(
        listed, "node long, size int, centre long, centre_size int, members array<long>")


def rare_buckets(apart: DataFrame, percent: int) -> DataFrame:
    """Entries (bucket, node, need, rest) that put each node into the buckets of its rarest differences from its centre.

    Sets of a and b members are similar if at most (a + b) * (100 - percent) / (100 + percent) members are in one of them only. If
    they differ from the centre in x and y members, they must share (x + y) / 2 of these differences less half
    that number. ``need`` is a node's part of this, times 2 * (100 + percent). Similar sets that need to share
    any then share one of the first size * (100 - percent) / percent + 1, in a common order.
    """
    members = apart.select("node", F.explode("members").alias("member"))
    shared = members.groupBy("member").agg(F.count("*").alias("holders")).where("holders > 1")
    rare = members.join(shared, "member").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("holders", "member"))).alias("rare"))
    # Differences that no other node has come first in the order and fill places without giving a bucket.
    alone = F.col("differing") - F.size("rare")
    places = F.expr(f"size * {100 - percent}L div {percent} + 1").cast("int")
    counted = apart.select("node", "size", F.size("members").alias("differing"))
    listed = counted.join(rare, "node").select("node", (F.col("differing") * F.lit(100 + percent) - F.col("size") * F.lit(100 - percent)).cast("long").alias("need"),
                                             F.size("rare").alias("left"), F.posexplode(F.slice("rare", F.lit(1), F.greatest(F.lit(0), places - alone))).alias("place", "one"))
    return listed.select(F.col("one.member").alias("bucket"), "node", "need", (F.col("left") - F.col("place")).alias("rest"))


def possible(percent: int) -> Column:
    """Whether the sizes and rests of two entries of a bucket allow the threshold."""
    return F.least("rest", "a_rest") * (100 + percent) >= (F.col("size") + F.col("a_size")) * percent


@dataclass
class Comparison:
    """Entries in buckets of several nodes, these nodes' full sets and marks, and the classes found (node, class)."""

    shared: DataFrame
    sets: DataFrame
    marks: DataFrame
    classes: DataFrame
    percent: int

    def with_earlier_match(self, first: DataFrame) -> DataFrame:
        """The nodes that are similar to a node that comes before them by ``first`` (node, at).

        Every node is compared with the earliest of its class in each of its buckets. Those that resemble none
        of these are compared with all earlier nodes of their class that share a bucket.
        """
        order = reliable_checkpoint(self.classes.join(first, "node"), "order")
        rows = reliable_checkpoint(self.shared.join(if_small(order), "node"), "ordered-buckets")
        carried = ("node", "size", "rest", "at")
        of = [F.col(f"a.{c}").alias(f"a_{c}") for c in carried]
        earliest = rows.groupBy("bucket", "class").agg(F.min_by(F.struct(*carried), "at").alias("a")).select("bucket", "class", *of)

        def matched(some: DataFrame, others: DataFrame) -> DataFrame:
            pairs = some.join(others, ["bucket", "class"]).where((F.col("a_at") < F.col("at")) & possible(self.percent)).select(
                F.col("node").alias("a"), F.col("a_node").alias("b")).distinct()
            return reliable_checkpoint(confirmed(pairs, self.sets, self.marks, self.percent).select(F.col("a").alias("node")).distinct(), "matched")

        found = matched(rows, earliest)
        begins = order.groupBy("class").agg(F.min_by("node", "at").alias("node"))
        rest = reliable_checkpoint(rows.join(found, "node", "left_anti").join(begins, ["class", "node"], "left_anti").select(*rows.columns), "unmatched")
        if rest.isEmpty():
            return found
        every = rows.select("bucket", "class", *[F.col(c).alias(f"a_{c}") for c in carried])
        return found.union(matched(rest, every))


def linked_classes(entries: DataFrame, fetch_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(node, class) of all nodes linked to another one; see :func:`compared`."""
    return compared(entries, fetch_sets, percent).classes


def compared(entries: DataFrame, fetch_sets: Callable[[DataFrame], DataFrame], percent: int) -> Comparison:
    """The classes of all nodes linked to another one, from the rows ``entries``, and what they were found with.

    An entry puts a node into a bucket: bucket, node, the size of its set, and how many of
    its members, this bucket's included, can still be shared (rest, at most the size). Pairs
    whose sizes or rests rule the threshold out are not compared. ``fetch_sets`` gives (node,
    hashes) for a table of nodes: the full sets as sorted 64-bit values.
    """
    shared = reliable_checkpoint(shared_buckets(entries.select("bucket", "node", F.col("size").cast("int"), F.col("rest").cast("int"))), "shared-buckets")
    sets = reliable_checkpoint(fetch_sets(shared.select("node").distinct()), "full-sets")
    marks = reliable_checkpoint(set_marks(sets), "set-marks")
    carried = ("node", "class", "size", "rest")

    def links_between(rows: DataFrame, others: DataFrame, apart: Column) -> DataFrame:
        pairs = rows.join(others, "bucket").where(apart & possible(percent)).select(F.least("node", "a_node").alias("a"), F.greatest("node", "a_node").alias("b")).distinct()
        return reliable_checkpoint(confirmed(pairs, sets, marks, percent), "links")

    def labelled(rows: DataFrame, classes: DataFrame) -> DataFrame:
        return rows.join(if_small(classes), "node", "left").withColumn("class", F.coalesce("class", "node"))

    def mixed_buckets(classes: DataFrame, held: Column) -> DataFrame:
        """The entries of buckets of several classes, if the number of nodes there meets ``held``."""
        rows = labelled(shared, classes)
        several = rows.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("nodes")).where(
            (F.col("low") != F.col("high")) & held).select("bucket")
        return reliable_checkpoint(rows.join(several, "bucket", "left_semi"), "mixed-buckets")

    rest = shared.withColumn("class", F.col("node"))
    links = classes = None
    for star in range(STARS):
        centres = rest.groupBy("bucket").agg(F.max(F.struct(F.xxhash64("node", F.lit(star)).alias("turn"), *carried)).alias("a")).select(
            "bucket", *[F.col(f"a.{c}").alias(f"a_{c}") for c in carried])
        found = links_between(rest, centres, F.col("class") != F.col("a_class"))
        if star and found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        classes = reliable_checkpoint(components(links), "classes")
        if not star:
            small = mixed_buckets(classes, F.col("nodes") <= FEW_NODES).join(marks, "node")
            others = small.select("bucket", *[F.col(c).alias(f"a_{c}") for c in (*carried, "mark")])
            found = links_between(small, others, (F.col("class") != F.col("a_class")) & (F.col("node") > F.col("a_node")) & marks_allow(percent))
            if not found.isEmpty():
                links = links.union(found)
                classes = reliable_checkpoint(components(links), "classes")
        rest = mixed_buckets(classes, F.col("nodes") > FEW_NODES)
        if rest.isEmpty():
            return Comparison(shared, sets, marks, classes, percent)
    placed = reliable_checkpoint(surroundings(rest), "surroundings")
    apart = reliable_checkpoint(differences(placed, sets), "differences")
    near = reliable_checkpoint(apart.where((F.col("node") != F.col("centre")) & (
        F.size("members") * F.lit(100 + percent) <= (F.col("size") + F.col("centre_size")) * F.lit(100 - percent))).select(F.col("node").alias("a"), F.col("centre").alias("b")), "links")
    links = links.union(near)
    classes = reliable_checkpoint(components(links), "classes")
    rows = reliable_checkpoint(labelled(shared_buckets(rare_buckets(apart, percent)), classes), "rare-buckets")
    others = rows.select("bucket", *[F.col(c).alias(f"a_{c}") for c in ("node", "class", "need", "rest")])
    need = F.col("need") + F.col("a_need")  # if none, both are linked to the centre
    pairs = rows.join(others, "bucket").where((F.col("class") != F.col("a_class")) & (F.col("node") > F.col("a_node")) & (need > 0) & (
        F.least("rest", "a_rest") * F.lit(2 * (100 + percent)) >= need)).select(F.col("a_node").alias("a"), F.col("node").alias("b")).distinct()
    found = reliable_checkpoint(confirmed(pairs, sets, marks, percent), "links")
    if not found.isEmpty():
        classes = reliable_checkpoint(components(links.union(found)), "classes")
    return Comparison(shared, sets, marks, classes, percent)

"""Near-duplicate documents with MinHash signatures in a forest of sorted orders.

A document is the set of its word shingles. Several independent orders sort all
signatures, so similar documents share long label prefixes and stand close
together. Every document is first compared with the next neighbours that share at
least ``min_depth`` label entries, and with the most typical documents that do. The
number of these pairs grows with the documents, and they make groups.

Documents that share such a prefix with another group are then joined on their
rarest shingles. This finds every pair among them, however many are alike.

Candidates are confirmed on the full sets. Documents with equal sets are one
node throughout, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.textarrays import LOWER, Words, chunks, mixed
from eventlake.operators.components import connected_components
from eventlake.session import checkpointed, ship_package


def _typed(docs: DataFrame, key: str) -> str:
    return f"{key} {docs.schema[key].dataType.simpleString()}"


def signatures(docs: DataFrame, trees: int, depth: int, shingle: int) -> DataFrame:
    """Set size, set digest and one label per tree for every (key, text) row."""
    random = np.random.Generator(np.random.PCG64(7))
    seeds = random.integers(0, 2**32, trees * depth, np.uint32)
    factors = random.integers(0, 2**32, trees * depth, np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), LOWER):
                doc, value = Words(chunk).shingles(shingle)
                size = np.bincount(doc, minlength=chunk.size)
                filled = np.flatnonzero(size)
                labels = np.zeros((chunk.size, trees * depth), ">u2")
                digest = np.zeros((chunk.size, 2), np.uint64)
                if len(filled):
                    begin = (np.cumsum(size) - size)[filled]
                    digest[filled, 0] = np.add.reduceat(value, begin)
                    digest[filled, 1] = np.add.reduceat(mixed(value), begin)
                    short = (value >> np.uint64(32)).astype(np.uint32)
                    for i, (seed, factor) in enumerate(zip(seeds, factors)):
                        least = np.minimum.reduceat((short ^ seed) * factor, begin)
                        labels[filled, i] = least ^ (least >> np.uint32(16))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[chunk.rows], pa.array(size.astype(np.int32)),
                     _binary(digest.view(np.uint8).reshape(chunk.size, -1)),
                     _binary(labels.view(np.uint8).reshape(chunk.size, -1))],
                    ["key", "n_shingles", "digest", "labels"])

    return docs.mapInArrow(sign, f"{_typed(docs, 'key')}, n_shingles int, digest binary, labels binary")


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a byte matrix as one binary value."""
    flat = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))])
    return flat.cast(pa.binary())


def neighbours(nodes: DataFrame, trees: int, depth: int, min_depth: int, reach: int,
               threshold: int) -> DataFrame:
    """Candidate pairs (a, b, votes) of ``nodes`` (key, component, n_shingles, labels) in different components.

    Pairs whose set sizes alone rule out ``threshold`` percent in common are left out,
    except next neighbours: every node that shares a prefix with another is in a pair.

    The sorted orders are range-partitioned, which also splits a region of very
    many alike documents. The few rows at the ends of the partitions are
    compared once more together, so no neighbours are missed between them.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    rows = (nodes.select("key", "component", "n_shingles", "labels", tree.alias("tree"))
            .select("tree", F.expr(f"substring(labels, tree * {2 * depth} + 1, {2 * depth})").alias("label"),
                    "key", "component", "n_shingles"))
    order, marks = ["tree", "label", "key"], ["tree", "label", "component", "n_shingles"]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            if held is None:
                yield from ends(rows[:reach])
            else:
                rows = pa.concat_tables([held, rows]).combine_chunks()
            fresh = rows.num_rows - batch.num_rows
            label = np.frombuffer(b"".join(rows["label"].to_pylist()), ">u2").reshape(-1, depth)[:, :min_depth]
            tree, group = rows["tree"].to_numpy(), rows["component"].to_numpy()
            size = rows["n_shingles"].to_numpy().astype(np.int64)
            for step in range(1, min(reach, rows.num_rows - 1) + 1):
                same = (tree[step:] == tree[:-step]) & (label[step:] == label[:-step]).all(axis=1)
                same &= group[step:] != group[:-step]
                if step > 1:
                    one, other = size[step:], size[:-step]
                    same &= 100 * np.minimum(one, other) >= threshold * np.maximum(one, other)
                first = np.flatnonzero(same)
                first = first[first + step >= fresh]
                if len(first):
                    yield from found(rows["key"].take(first), rows["key"].take(first + step))
            held = rows[-reach:]
        if held is not None:
            yield from ends(held)

    def found(a, b):
        none = [pa.nulls(len(a), kind) for kind in (pa.int32(), pa.binary(), a.type, pa.int32())]
        yield from pa.table([a, b, *none], ["a", "b", *marks]).to_batches()

    def ends(rows):
        none = pa.nulls(rows.num_rows, rows["key"].type)
        yield from pa.table([rows["key"], none, *(rows[m] for m in marks)], ["a", "b", *marks]).to_batches()

    kind = nodes.schema["key"].dataType.simpleString()
    schema = f"a {kind}, b {kind}, tree int, label binary, component {kind}, n_shingles int"
    out = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                       .mapInArrow(pairs, schema))
    border = out.where(F.col("tree").isNotNull()).select("tree", "label", F.col("a").alias("key"), *marks[2:])
    border = border.distinct().coalesce(1).sortWithinPartitions(*order).mapInArrow(pairs, schema)
    return (out.unionByName(border).where(F.col("tree").isNull())
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.count("*").alias("votes")))


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """The shingles of every (key, text) row as an array of 64-bit hashes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), LOWER):
                doc, value = Words(chunk).shingles(shingle)
                bounds = np.searchsorted(doc, np.arange(chunk.size + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[chunk.rows], pa.ListArray.from_arrays(bounds, value.view(np.int64))],
                    ["key", "shingles"])

    return docs.mapInArrow(sets, f"{_typed(docs, 'key')}, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose sets share ``threshold`` percent of their union or more."""
    one, other = (sets.select(F.col("key").alias(k), F.col("shingles").alias(f"_{k}")) for k in "ab")
    shared = F.size(F.array_intersect("_a", "_b"))
    return (pairs.select("a", "b").join(one, "a").join(other, "b")
            .where(100 * shared >= threshold * (F.size("_a") + F.size("_b") - shared)).select("a", "b"))


def likeliest(pairs: DataFrame, count: int) -> DataFrame:
    """The pairs that are among the ``count`` most voted ones of either document."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "votes"))
    best = both.groupBy("a").agg(F.slice(F.sort_array(F.collect_list(F.struct("votes", "b")), False), 1, count)
                                 .alias("likely"))
    return (best.select("a", F.explode("likely.b").alias("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def prefixes(nodes: DataFrame, trees: int, depth: int, min_depth: int) -> DataFrame:
    """Every node once a tree, with ``prefix``, the start of its label there, in place of all labels."""
    starts = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)),
                         lambda t: F.xxhash64(t, F.col("labels").substr(t * (2 * depth) + 1, F.lit(2 * min_depth))))
    return nodes.select(*(c for c in nodes.columns if c != "labels"), F.explode(starts).alias("prefix"))


def typical_pairs(nodes: DataFrame, trees: int, depth: int, min_depth: int, count: int, threshold: int) -> DataFrame:
    """Candidate pairs (a, b): every node with the ``count`` most typical ones that it shares a prefix with.

    A node is the more typical, the more nodes share its prefixes; copies of one text share
    most with the text itself. Nodes that are alike at all are mostly like the same typical
    ones, so few are left to compare with all others.
    """
    rows = prefixes(nodes.select("key", "n_shingles", "labels"), trees, depth, min_depth)
    crowds = rows.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    # A node has one prefix a tree, so its list is short.
    ranked = (rows.join(crowds, "prefix").groupBy("key", "n_shingles")
              .agg(F.sum("n").alias("shared"), F.collect_list("prefix").alias("prefixes"))
              .select("key", F.struct("shared", "key", "n_shingles").alias("one"), F.explode("prefixes").alias("prefix")))
    typical = ranked.groupBy("prefix").agg(F.max("one").alias("other"))
    fits = 100 * F.least("one.n_shingles", "other.n_shingles") >= threshold * F.greatest("one.n_shingles", "other.n_shingles")
    best = (ranked.join(typical, "prefix").where((F.col("key") != F.col("other.key")) & fits)
            .groupBy("key").agg(F.slice(F.sort_array(F.collect_set("other"), False), 1, count).alias("others")))
    return (best.select("key", F.explode("others.key").alias("typical"))
            .select(F.least("key", "typical").alias("a"), F.greatest("key", "typical").alias("b")))


def apart(nodes: DataFrame, trees: int, depth: int, min_depth: int) -> DataFrame:
    """(key, component) of the nodes that share a prefix with nodes of other components."""
    rows = prefixes(nodes, trees, depth, min_depth)
    mixed = (rows.groupBy("prefix").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where(F.col("least") != F.col("most")).select("prefix"))
    return rows.join(mixed, "prefix", "left_semi").select("key", "component").distinct()


def rare_pairs(nodes: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (key, component) in different components, with every one that meets ``threshold``."""
    return rare_meetings(nodes, sets, threshold).distinct()


def rare_meetings(nodes: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs of ``rare_pairs``, each as often as the two sets have one of their first shingles in common.

    Two sets of n and m shingles that do so share at least threshold * (n + m) /
    (100 + threshold). With all shingles in one order, the rarest first, their
    first common one has that many at or after it in both sets. So a set is
    listed under its first shingles only, and apart for each size of the other
    set, in steps of about five percent. A list of two sizes matches sets of one with
    those of the other only, since equal sizes have a list of their own.
    """
    step = math.log(1.05)
    size_class = lambda n: F.floor(F.log(n.cast("double")) / step).cast("int")
    words = sets.join(nodes, "key").select("key", "component", F.size("shingles").alias("n"),
                                           F.explode("shingles").alias("shingle"))
    common = (words.groupBy("shingle", "component").count().groupBy("shingle").agg(F.count("*").alias("df"))
              .where("df > 1"))
    # Shingles of one component only come first of all and match nothing, so their number is enough.
    ranked = (words.join(common, "shingle").groupBy("key", "component", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("shared"))
              .select("key", "component", "n", F.posexplode("shared.shingle").alias("at", "shingle"),
                      (F.col("n") - F.size("shared")).alias("alone")))
    left = F.col("n") - F.col("alone") - F.col("at")  # shingles from this one on
    own = size_class(F.col("n"))
    # The other set has at most this many shingles, and no fewer than the threshold allows.
    most = F.least(F.floor(left * (100 + threshold) / threshold) - F.col("n"), F.floor(F.col("n") * 100 / threshold))
    least = F.ceil(F.col("n") * threshold / 100)
    lists = (ranked.where(most >= least)
             .select("key", "component", "n", left.cast("int").alias("left"), "shingle", own.alias("own"),
                     F.explode(F.sequence(size_class(least), size_class(most))).alias("other"))
             .select("key", "component", "n", "left", "other",
                     F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("list")))
    lists = checkpointed(lists)
    # The largest component of a list isn't compared with itself.
    largest = (lists.groupBy("list", "component").agg(F.count("*").alias("n"))
               .groupBy("list").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    side = lambda key: [F.col("key").alias(key), *(F.col(c).alias(f"{c}_{key}") for c in ("component", "n", "left"))]
    few = (lists.join(largest, "list").where(F.col("component") != F.col("largest"))
           .select(F.xxhash64("list", "other").alias("half"), "largest", *side("a")))
    facing = lists.select(F.xxhash64("list", own).alias("half"), *side("b"))
    enough = (100 + threshold) * F.least("left_a", "left_b") >= threshold * (F.col("n_a") + F.col("n_b"))
    once = (F.col("component_b") == F.col("largest")) | (F.col("a") < F.col("b"))
    return (few.join(facing, "half")
            .where((F.col("component_a") != F.col("component_b")) & enough & once)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: int = 75, shingle: int = 5,
                trees: int = 32, depth: int = 6, min_depth: int = 4, reach: int = 3,
                typical: int = 3) -> DataFrame:
    """Every row's key, set size, group and whether it is the one that stays.

    Texts are lower-cased (A to Z) and split at ASCII white space. Two documents
    are linked when their shingle sets share ``threshold`` percent of their
    union; ``component_id`` is the least key reachable over links. Null, empty
    and blank texts have no shingles and form groups of their own. Keys are
    taken as unique.

    A pair exactly at 75 percent is missed by all 32 trees about once in 200,000.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    prints = checkpointed(signatures(rows, trees, depth, shingle))
    filled = prints.where("n_shingles > 0")
    nodes = checkpointed(filled.groupBy("digest").agg(F.min(F.struct("key", "n_shingles", "labels")).alias("least"))
                         .select("digest", "least.*"))
    current = nodes.select("key", F.col("key").alias("component"), "n_shingles", "labels")
    # Near neighbours make groups first, so that the exact join compares only what is still apart.
    pairs = checkpointed(neighbours(current, trees, depth, min_depth, reach, threshold))
    close = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    sets = checkpointed(shingle_sets(rows.join(close, "key", "left_semi"), shingle))
    alike = current.join(close, "key", "left_semi")
    likely = likeliest(pairs, 4).unionByName(typical_pairs(alike, trees, depth, min_depth, typical, threshold)).distinct()
    groups = checkpointed(connected_components(confirmed(likely, sets, threshold), "a", "b"))
    known = groups.select(F.col("node").alias("key"), "component")
    current = checkpointed(alike.drop("component").join(known, "key", "left")
                           .withColumn("component", F.coalesce("component", "key")))
    rest = checkpointed(rare_pairs(checkpointed(apart(current, trees, depth, min_depth)), sets, threshold))
    # The groups so far stand for their links.
    links = groups.toDF("a", "b").unionByName(confirmed(rest, sets, threshold))
    groups = checkpointed(connected_components(links, "a", "b"))

    named = (nodes.select("digest", F.col("key").alias("node")).join(groups, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "key")
    return (prints.select("key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select(F.col("key").alias(key), F.col("n_shingles").cast("long").alias("n_shingles"),
                    component.alias("component_id"), (F.col("key") == component).alias("kept")))

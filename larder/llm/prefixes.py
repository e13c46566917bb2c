"""Conversations as a trie of shared beginnings, with totals over every branch.

A node is a distinct sequence of first turns. Totals over the nodes below each node come from
a centroid decomposition of the parent edges: a component is split at a node that leaves at
most half of its weight on any side, the total of what lies below that node is added to the
nodes on the path from it to the component's top, and the parts are split again. The path's
nodes and the parts thus see every total once, whatever the depth of the trie.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored

#: Components of at most this many nodes are split on within one task.
PIECE_NODES = 50_000
#: Ids that share all but their last bits are joined to one piece of text before they are digested.
_ID_BITS = 12



def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's beginnings: ``conv_id, depth, a, b, parent_a, parent_b, bytes, n_turns``.

    ``a`` and ``b`` sum two hashes of each turn with its position, so equal beginnings have
    equal sums, and what the sums were before the last turn names the parent.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = (turns.where("conv_id is not null")
                .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
                .withColumn("depth", F.row_number().over(order)))
    hashes = [F.xxhash64(F.lit(seed), "depth", "role", "text").cast("decimal(20,0)").alias(name) for seed, name in ((1, "last_a"), (2, "last_b"))]
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = ids.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0), *[F.lit(0).cast("decimal(20,0)")] * 2, F.lit(0).cast("long"))
    rows = numbered.select("conv_id", "depth", *hashes, F.octet_length("text").cast("long").alias("bytes")).union(roots)
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.select("*", F.sum("last_a").over(so_far).alias("sum_a"), F.sum("last_b").over(so_far).alias("sum_b"),
                       F.max("depth").over(Window.partitionBy("conv_id")).alias("n_turns"))

    def fold(name: str) -> Column:
        return (F.expr(name) % F.lit((1 << 63) - 1)).cast("long")

    return sums.select("conv_id", "depth", fold("sum_a").alias("a"), fold("sum_b").alias("b"), fold("sum_a - last_a").alias("parent_a"),
                       fold("sum_b - last_b").alias("parent_b"), "bytes", "n_turns")


def _nodes(steps: DataFrame) -> DataFrame:
    """One row per distinct beginning, named by its smallest conversation and its depth.

    ``weight`` counts the steps of all conversations from the node on: a weight over the
    branch that needs no pass over the trie.
    """
    nodes = steps.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("parent_a").alias("parent_a"),
        F.first("parent_b").alias("parent_b"), F.first("bytes").alias("bytes"), F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"))
    nodes = stored(nodes, "beginnings")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "parent_a", "parent_b"], "left")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    return stored(nodes.join(children, ["depth", "a", "b"], "left").fillna(0, ["n_children"]), "trie")


def _local_totals(parents: list[int], values: list[list[int]]) -> list[list[int]]:
    """Totals of each value over every node and all below it; parents come before their children.

    A node without a parent in the list (-1) is the top of its component.
    """
    totals = [list(v) for v in values]
    label, parts = list(range(len(parents))), {}
    for node, parent in enumerate(parents):
        if parent >= 0:
            label[node] = label[parent]
        parts.setdefault(label[node], []).append(node)
    waiting, size = list(parts.values()), [0] * len(parents)
    up = parents[:]  # -1 once the edge to the parent is cut
    while waiting:
        part = waiting.pop()
        if len(part) == 1:
            continue
        for node in part:
            size[node] = 1
        for node in reversed(part):
            if up[node] >= 0:
                size[up[node]] += size[node]
        centre = next(node for node in reversed(part) if 2 * size[node] >= len(part))
        below = {centre: centre}
        split: dict[int, list[int]] = {}
        for node in part:
            parent = up[node]
            if node == centre:
                continue
            if parent in below:
                below[node] = node if parent == centre else below[parent]
            split.setdefault(below.get(node, -1), []).append(node)
        for total, value in zip(totals, values):
            inside = sum(value[node] for node in below)
            total[centre] += inside - value[centre]
            node = up[centre]
            while node >= 0:
                total[node] += inside
                node = up[node]
        for child in split:
            if child >= 0:
                up[child] = -1
        up[centre] = -1
        waiting += split.values()
    return totals


def _totals_of_pieces(nodes: DataFrame, piece_nodes: int) -> DataFrame:
    """Totals within each component, taking whole components until they hold ``piece_nodes``."""
    order = ["top_conv", "top_depth", "depth", "conv_id"]

    def totals(rows: list[tuple]) -> pa.RecordBatch:
        _, top_depths, depths, ids, parents, *values = zip(*rows)
        place = {key: i for i, key in enumerate(zip(ids, depths))}
        edges = [-1 if depth == top else place[parent, depth - 1] for top, depth, parent in zip(top_depths, depths, parents)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(depths, pa.int32()), *(pa.array(v, pa.int64()) for v in _local_totals(edges, values))],
            ["conv_id", "depth", "leaf", "saved"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        rows = itertools.chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        for _, part in itertools.groupby(rows, key=lambda row: row[:2]):
            waiting += part
            if len(waiting) >= piece_nodes:
                yield totals(waiting)
                waiting = []
        if waiting:
            yield totals(waiting)

    return (nodes.select(*order, "parent_conv_id", "leaf", "saved").repartition("top_conv", "top_depth").sortWithinPartitions(*order)
            .mapInArrow(run, "conv_id long, depth int, leaf long, saved long"))


def _split(live: DataFrame, large: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each component in ``large`` at its centre; returns the parts and the totals that go up."""
    component = ["top_conv", "top_depth"]
    centre = (live.join(large, component).where("2 * weight > top_weight").groupBy(component)
              .agg(F.max(F.struct("depth", "conv_id", "weight")).alias("c")).select(
                  *component, F.col("c.depth").alias("c_depth"), F.col("c.conv_id").alias("c_conv"), F.col("c.weight").alias("c_weight")))
    centre = stored(centre, "centres")
    above = (centre.join(paths.select(F.col("conv_id").alias("c_conv"), "depth", F.col("node_conv").alias("conv_id")), "c_conv")
             .where("depth >= top_depth and depth < c_depth").select(*component, "depth", "conv_id", F.lit(True).alias("above")))

    def on_path(name: str, below: int) -> DataFrame:
        """The nodes that conversations pass ``below`` the centre's depth."""
        return paths.select("conv_id", (F.col("depth") - below).alias("c_depth"), F.col("node_conv").alias(name))

    split = (live.join(centre, component).join(on_path("own", 0), ["conv_id", "c_depth"], "left")
             .join(on_path("child", 1), ["conv_id", "c_depth"], "left").join(above, [*component, "depth", "conv_id"], "left")
             .withColumn("below", F.coalesce((F.col("depth") >= F.col("c_depth")) & (F.col("own") == F.col("c_conv")), F.lit(False))))
    split = stored(split, "split-components")
    inside = split.where("below").groupBy(component).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    totals = split.where("above or (below and depth = c_depth)").select(*component, "conv_id", "depth").join(inside, component)
    upper = split.where("not below").withColumn("weight", F.expr("if(above, weight - c_weight, weight)"))
    lower = split.where("below and depth > c_depth").withColumn("top_conv", F.col("child")).withColumn("top_depth", F.col("c_depth") + 1)
    return upper.select(live.columns).union(lower.select(live.columns)), totals.select("conv_id", "depth", "leaf", "saved")


def _branch_totals(nodes: DataFrame, steps: DataFrame, piece_nodes: int) -> DataFrame:
    """Number of leaves and saved bytes in each node's branch.

    Components above ``piece_nodes`` are split in Spark, all of them in each round, which at
    least halves their weight; the others are split on within one task each.
    """
    live = nodes.select("conv_id", "depth", "parent_conv_id", "weight", (F.col("n_children") == 0).cast("long").alias("leaf"),
                        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), F.lit(0).cast("long").alias("top_conv"), F.lit(0).alias("top_depth"))
    component, pieces, added, paths = ["top_conv", "top_depth"], [], [], None
    while True:
        sizes = live.groupBy(component).agg(F.count("*").alias("n"), F.max("weight").alias("top_weight"))
        large = stored(sizes.where(F.col("n") > piece_nodes).drop("n"), "large-components")
        if large.isEmpty():
            break
        if paths is None:
            names = nodes.select("depth", "a", "b", F.col("conv_id").alias("node_conv"))
            paths = stored(steps.join(names, ["depth", "a", "b"]).select("conv_id", "depth", "node_conv"), "paths")
        pieces.append(live.join(large, component, "left_anti"))
        live, totals = _split(live.join(large, component, "left_semi"), large, paths)
        live = stored(live, "components")
        added.append(totals)
    totals = _totals_of_pieces(reduce(DataFrame.union, pieces, live), piece_nodes)
    return reduce(DataFrame.union, added, totals).groupBy("conv_id", "depth").agg(
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _end_digests(steps: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are joined in Spark in bounded pieces, whose texts then stream through the digest in order.
    """
    key = ["depth", "a", "b"]
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = steps.where("depth = n_turns").groupBy(*key, F.shiftright("conv_id", _ID_BITS).alias("piece")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        for node, parts in itertools.groupby(rows, key=lambda row: row[:3]):
            digest = hashlib.sha256(next(parts)[3].encode())
            for part in parts:
                digest.update(b"," + part[3].encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, digest.hexdigest())))], schema)

    names = [*key, "ends_sha256"]
    schema = pa.schema(zip(names, [pa.int32(), pa.int64(), pa.int64(), pa.string()]))
    return (pieces.repartition(*key).sortWithinPartitions(*key, "piece").select(*key, "ids")
            .mapInArrow(run, "depth int, a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, piece_nodes: int = PIECE_NODES) -> DataFrame:
    """The trie of all conversations' beginnings, one row per node.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are ordered
    by ``turn`` (null first, ties by role and text); null roles and texts count as empty, and
    rows without a ``conv_id`` are left out. ``conversations`` (``conv_id``) may name further
    conversations that have no turns. Without any conversation there are no rows.

    A node at depth ``d`` is a distinct sequence of ``d`` turns; the root has none. Returns
    ``conv_id`` (smallest conversation with that beginning), ``depth``, ``parent_conv_id``
    (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of its
    branch), ``saved_tokens`` (bytes of text that its branch would repeat without sharing) and
    ``ends_sha256`` (digest of the ids that end there, ascending and joined by commas).
    """
    steps = stored(_steps(turns, conversations), "steps")
    nodes = _nodes(steps)
    totals = _branch_totals(nodes, steps, piece_nodes)
    return (nodes.join(totals, ["conv_id", "depth"]).join(_end_digests(steps), ["depth", "a", "b"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))

"""Exact similarity join of texts by the Jaccard index of their word shingles, up to connection.

Sets that are highly similar have nearly the same partners, so most sets never search. Each set
is first compared with the leaders of the groups that share one of its min-hashes; those that are
linked form a star. Then the sets' rarest shingles are indexed. A star is one block of a shingle's
list, with the best position of its sets, and is skipped whole where that position or an
existing connection rules a new link out. Leaders of the blocks that remain are compared, and
from their overlap and what each set has beyond its leader follows which sets still can be linked.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import SpanHash, lower_ascii, stored, utf8_blocks, word_spans
from larder.llm.components import connected_components

#: Min-hashes under which a set looks for a leader, as odd multipliers; any will do.
MIN_HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
#: Shingles that are ordered by their frequency; all others count as rare. It bounds what every task holds.
FREQUENT = 1 << 17
#: Bytes of text that are hashed at a time.
_BLOCK_BYTES = 1 << 19
#: Shingle hashes that are counted or packed at a time.
_RANGE = 1 << 20
#: Sets compared with one leader in one task.
_COMPARED = 512


def _combined(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` neighbouring word hashes."""
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xFF51AFD7ED558CCD) + words[i:i + n]
        total ^= total >> np.uint64(31)
    return total * np.uint64(0xC4CEB9FE1A85EC53)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``size`` words, for a block of texts at a time.

    A-Z is lower-cased. A text with fewer words has them all as its one shingle, a text
    without words has none.
    """
    for _, offsets, data in utf8_blocks(texts, _BLOCK_BYTES):
        start, end, owner = word_spans(data, offsets)
        words = SpanHash(lower_ascii(data))(start, end)
        shingles = _combined(words, size) if len(words) >= size else words[:0]
        edges = np.searchsorted(owner, np.arange(len(offsets)))
        found = []
        for at, to in zip(edges[:-1], edges[1:]):
            one = np.sort(shingles[at:to - size + 1] if to - at >= size else _combined(words[at:to], to - at)[:to - at])
            found.append(one[np.append(True, one[1:] != one[:-1])[:len(one)]])
        yield found


def _per_text(table: DataFrame, make, schema: str, size: int) -> DataFrame:
    """Apply ``make(keys, sets)`` to a block of rows at a time; the text is the table's last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *keys, texts = batch.columns
            at = 0
            for sets in shingle_sets(texts, size):
                yield make([key.slice(at, len(sets)) for key in keys], sets)
                at += len(sets)

    return table.mapInArrow(run, schema)


def _described(docs: DataFrame, size: int) -> DataFrame:
    """Size, digest and min-hashes of each row's set."""

    def make(keys: list[pa.Array], sets: list[np.ndarray]) -> pa.RecordBatch:
        digests = [int(((s ^ s >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)).sum(dtype=np.uint64)) for s in sets]
        lows = [[int((s * np.uint64(m)).min()) if len(s) else 0 for s in sets] for m in MIN_HASHES]
        longs = [pa.array(np.array(v, np.uint64).view(np.int64)) for v in (digests, *lows)]
        return pa.RecordBatch.from_arrays([*keys, pa.array([len(s) for s in sets], pa.int64()), *longs],
                                          ["doc_id", "text_id", "n", "set_id", "low0", "low1", "low2"])

    return _per_text(docs, make, "doc_id long, text_id long, n long, set_id long, low0 long, low1 long, low2 long", size)


def _frequent(texts: DataFrame, size: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles over all sets, sorted, with the bit length of their counts.

    All shingles are counted, by the upper half of their hashes: those only decide an order, in
    which any two that share them take the same place. Tasks exchange sorted hashes packed by
    ranges, of which each holds about ``_RANGE`` of the ``total``.
    """
    ranges = np.linspace(0, 1 << 32, max(1, total // _RANGE) + 1).astype(np.uint64)

    def pack(halves: list[np.ndarray]) -> pa.RecordBatch:
        merged = np.sort(np.concatenate(halves))
        edges = np.searchsorted(merged, ranges)
        part = np.flatnonzero(np.diff(edges))
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array([merged[edges[i]:edges[i + 1]].tobytes() for i in part], pa.binary())],
                                          ["part", "hashes"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for sets in itertools.chain.from_iterable(shingle_sets(batch.column(1), size) for batch in batches):
            waiting.append((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32))
            held += len(waiting[-1])
            if held >= _RANGE:
                yield pack(waiting)
                waiting, held = [], 0
        if held:
            yield pack(waiting)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(zip(*batch.columns) for batch in batches)
        for _, parts in itertools.groupby(rows, key=lambda row: row[0].as_py()):
            found, count = np.unique(np.concatenate([np.frombuffer(p.as_py(), np.uint32) for _, p in parts]), return_counts=True)
            often = count > 3
            yield pa.RecordBatch.from_arrays([pa.array(found[often].astype(np.int64)), pa.array(np.frexp(count[often])[1], pa.int32())], ["half", "level"])

    counts = (texts.mapInArrow(packed, "part int, hashes binary").repartition("part").sortWithinPartitions("part")
              .mapInArrow(counted, "half long, level int"))
    counts = stored(counts, "shingle-counts")
    kept, least = 0, 64
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):
        if kept + n > FREQUENT:
            break
        kept, least = kept + n, level
    found = counts.where(F.col("level") >= least).toArrow()
    half, level = found["half"].to_numpy().astype(np.uint64), found["level"].to_numpy().astype(np.int8)
    order = np.argsort(half)
    return half[order], level[order]


def _postings(texts: DataFrame, size: int, percent: int, total: int) -> DataFrame:
    """The shingles of each set of which any linked pair has one in common, rarest first.

    ``rest`` is how many of the set's shingles are left from this one on.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent(texts, size, total))

    def make(keys: list[pa.Array], sets: list[np.ndarray]) -> pa.RecordBatch:
        known, levels = frequent.value
        found, rest, lengths = [], [], []
        for s in sets:
            if len(known):
                half = s >> np.uint64(32)
                at = np.minimum(np.searchsorted(known, half), len(known) - 1)
                s = s[np.argsort(np.where(known[at] == half, levels[at], 0), kind="stable")]
            n = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
            found.append(s[:n])
            rest.append(len(s) - np.arange(n))
            lengths.append(n)
        rows = np.repeat(keys[0].to_numpy(zero_copy_only=False), lengths)
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(rest), pa.int64())],
                                          ["set_id", "shingle", "rest"])

    return _per_text(texts, make, "set_id long, shingle long, rest long", size)


def _overlaps(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``(a, b, shared)`` for pairs of sets ``(a, b)``; the set ``a`` is read once for many ``b``."""
    part = F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / _COMPARED))
    pairs = stored(pairs.join(pairs.groupBy("a").agg(F.count("*").alias("n")), "a").select("a", "b", part.alias("part")), "pairs")
    first = pairs.select("a", "part").distinct().join(texts.withColumnRenamed("set_id", "a"), "a").select(
        "a", "part", F.lit(False).alias("other"), F.col("a").alias("b"), "text")
    others = pairs.join(texts.withColumnRenamed("set_id", "b"), "b").select("a", "part", F.lit(True), "b", "text")
    rows = first.union(others).repartition("a", "part").sortWithinPartitions("a", "part", "other")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = np.zeros(0, np.uint64)
        for batch in batches:
            found, sets = [], itertools.chain.from_iterable(shingle_sets(batch.column(4), size))
            for a, other, b, one in zip(batch.column(0), batch.column(2), batch.column(3), sets):
                if other.as_py():
                    found.append((a.as_py(), b.as_py(), len(np.intersect1d(leader, one, assume_unique=True))))
                else:
                    leader = one
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["a", "b", "shared"])

    return rows.mapInArrow(run, "a long, b long, shared long")


def similar_groups(docs: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Connect documents whose shingle sets have ``100 * shared >= percent * union``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the smallest ``doc_id``
    reachable by links, its own included. Copies and repeated rows are linked. Null, empty and
    blank texts have an empty set and are linked with nothing, so they keep their ``doc_id``. A
    group without any ``doc_id`` has a null ``component_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("text_id"), F.col("text").cast("string"))
    described = stored(_described(docs, shingle_words), "shingle-sets")
    origin = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id"))
    sets = stored(described.where("n > 0").groupBy("set_id", "n", "low0", "low1", "low2").agg(origin.alias("origin")), "distinct-sets")
    origins = sets.select("set_id", F.col("origin.doc_id").alias("from_id"), F.col("origin.text_id").alias("text_id"))
    texts = stored(docs.join(origins, "text_id").where("doc_id <=> from_id").select("set_id", "text"), "distinct-texts")

    def linked(n_a: str, n_b: str, shared: str) -> str:
        return f"{shared} * {100 + percent} >= {percent} * ({n_a} + {n_b})"

    def sizes(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"))

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        return stored(_overlaps(pairs, texts, shingle_words).join(sizes("a"), "a").join(sizes("b"), "b")
                      .withColumn("linked", F.expr(linked("n_a", "n_b", "shared"))), name)

    # stars: sets linked with the leader of a group that shares a min-hash
    near = None
    for low in ("low0", "low1", "low2"):
        leaders = sets.groupBy(low).agg(F.min("set_id").alias("a"), F.count("*").alias("size")).where("size > 1")
        found = sets.join(leaders, low).where("set_id != a").select("a", F.col("set_id").alias("b"))
        near = found if near is None else near.union(found)
    near = compared(near.distinct(), "compared-with-leaders").where("linked")
    follows = near.join(near.select(F.col("a").alias("b")).distinct(), "b", "left_anti").groupBy("b").agg(
        F.max(F.struct("shared", "a")).alias("best")).select(F.col("b").alias("set_id"), F.col("best.a").alias("leader"), F.col("best.shared").alias("shared"))
    groups = connected_components(near.select("a", "b")).withColumnRenamed("node", "set_id").withColumnRenamed("component", "linked_to")
    stars = stored(sets.select("set_id", "n").join(follows, "set_id", "left").join(groups, "set_id", "left").select(
        "set_id", "n", F.coalesce("leader", "set_id").alias("leader"), F.coalesce(F.col("n") - F.col("shared"), F.lit(0)).alias("beyond"),
        F.coalesce("linked_to", "set_id").alias("linked_to")), "stars")

    # blocks of the index that can hold a new link
    total = sets.agg(F.sum("n")).first()[0] or 0
    lists = Window.partitionBy("shingle")
    shared = (_postings(texts, shingle_words, percent, total).select("*", F.min("set_id").over(lists).alias("low"), F.max("set_id").over(lists).alias("high"))
              .where("low != high").drop("low", "high"))
    index = stored(stored(shared, "shared-shingles").join(stars, "set_id"), "index")
    blocks = index.groupBy("shingle", "leader", "linked_to").agg(F.max("rest").alias("rest"), F.min("n").alias("least"), F.max("n").alias("most"))
    a, b = (blocks.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in blocks.columns[1:]]) for side in "ab")
    possible = a.join(b, "shingle").where(
        f"leader_a < leader_b and linked_to_a != linked_to_b and {linked('least_a', 'least_b', 'least(rest_a, rest_b)')}"
        f" and 100 * most_a >= {percent} * least_b and 100 * most_b >= {percent} * least_a")
    leaders = compared(possible.select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b")).distinct(), "compared-leaders")

    # sets beyond their leaders: what they share follows from the leaders' overlap, up to a bound. What a
    # set adds to that bound depends on it alone, so the best of each star shows which pairs of stars, and
    # which sets of them, can reach a link; only their shingles are joined
    adds = f"{100 + percent} * beyond - {percent} * n"
    best = stars.groupBy("leader").agg(F.max(F.expr(adds)).alias("best"))
    apart = (leaders.where("not linked").select(F.col("a").alias("leader_a"), F.col("b").alias("leader_b"), "shared")
             .join(best.toDF("leader_a", "best_a"), "leader_a").join(best.toDF("leader_b", "best_b"), "leader_b")
             .where(f"{100 + percent} * shared + best_a + best_b >= 0"))
    apart = stored(apart, "stars-to-compare")
    a, b = (index.withColumn("adds", F.expr(adds)).select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "leader", "beyond", "n", "rest", "linked_to", "adds")])
            for side in "ab")
    members = (apart.join(a, "leader_a").where(f"{100 + percent} * shared + adds_a + best_b >= 0").join(b, ["leader_b", "shingle"])
               .where("(set_id_a != leader_a or set_id_b != leader_b) and linked_to_a != linked_to_b")
               .where(linked("n_a", "n_b", "least(shared + beyond_a + beyond_b, rest_a, rest_b)"))
               .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct())
    links = near.select("a", "b").union(leaders.where("linked").select("a", "b")).union(
        compared(members, "compared-members").where("linked").select("a", "b"))
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    labelled = stored(described.where("n > 0").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "labelled")
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(
        described.where("n = 0").select("doc_id", "n", "doc_id"))

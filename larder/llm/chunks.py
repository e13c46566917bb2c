"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over each text, and a chunk ends wherever this hash is the smallest of some window.
Where chunks end thus depends on the bytes near by alone: equal passages are cut alike wherever they
stand, and text put in before them shifts nothing. Chunks are deduplicated by digest across the corpus;
where a run of repeated chunks ends, its text is compared with that around the chunk's first copy, so
that a passage goes from its first to its last common byte.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import each_row, stored
from larder.llm.repeats import pack

#: What each byte adds to the gear hash; any fixed values serve. 16 bits hold the last 16 bytes.
_GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256, np.uint16)
_ROLLED = 16
#: Chunks that are packed at a time, and bits of their digest that choose the part that they go to.
_PACKED, _PART_BITS = 1 << 19, 12
#: Chunks of one digest, of those packed at a time, that are held in memory until its first copy is known.
_HELD = 256


def _sliding(smaller_or_larger: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = smaller_or_larger(values[:-done], values[done:]), 2 * done
    return values if done == width else smaller_or_larger(values[:done - width], values[width - done:])


def _window(min_bytes: int) -> int:
    """Window for which each passage of ``min_bytes`` holds two windows apart, and so a whole chunk."""
    return max(1, (min_bytes - _ROLLED + 1) // 2)


def chunk_ends(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Where the chunks of a text end, its own end included."""
    window = _window(min_bytes)
    if len(data) < window + _ROLLED:
        return np.array([len(data)][:len(data)], np.int64)
    rolled = _GEAR[data]
    for width in (1, 2, 4, 8):
        rolled[width:] += rolled[:-width] << np.uint16(width)
    rolled = rolled[_ROLLED - 1:]
    lowest = np.pad(_sliding(np.minimum, rolled, window), window - 1)
    ends = np.flatnonzero(rolled == _sliding(np.maximum, lowest, window)) + _ROLLED
    return ends if ends[-1] == len(data) else np.append(ends, len(data))


class Chunks:
    """Chunks of one text with their digests."""

    def __init__(self, text: bytes, min_bytes: int):
        self._text, self._reach = text, _window(min_bytes) + _ROLLED
        self.ends = chunk_ends(np.frombuffer(text, np.uint8), min_bytes).tolist()
        self.starts = [0, *self.ends[:-1]][:len(self.ends)]
        # with the bytes that the chunk's start depends on, as a chunk can be so short that it is found anywhere
        self.digests = np.array([xxhash.xxh3_64_intdigest(text[max(0, a - _ROLLED):b]) for a, b in zip(self.starts, self.ends)], np.uint64).view(np.int64)

    def neighbours(self) -> np.ndarray:
        """Half the digest of the chunk before and of the one after, for each chunk."""
        half = np.pad(self.digests.view(np.uint64) >> np.uint64(32), 1)
        return (half[:-2] << np.uint64(32) | half[2:])[:len(self.digests)].view(np.int64)

    def around(self, chunk: int) -> tuple[bytes, bytes]:
        """Text before and after a chunk, as far as a passage can go on beyond its last whole chunk."""
        start, end = self.starts[chunk], self.ends[chunk]
        return self._text[max(0, start - self._reach):start], self._text[end:end + self._reach]


def _common(left: bytes, right: bytes) -> int:
    """Bytes that both begin with."""
    return next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))


def repeated_bytes(text: bytes, earlier: set[int], around: dict[int, tuple[bytes, bytes]], min_bytes: int) -> np.ndarray:
    """Which bytes lie in passages of ``min_bytes`` or more that were there before.

    ``earlier`` has the digests of chunks in earlier documents, and ``around`` the text beside the
    first copy of those with other neighbours here. Chunks that the text itself repeats count too.
    """
    chunks, first, again = Chunks(text, min_bytes), {}, []
    for at, digest in enumerate(chunks.digests.tolist()):
        again.append(digest in earlier or digest in first)
        first.setdefault(digest, at)
    drop = np.repeat(np.array(again, bool), np.subtract(chunks.ends, chunks.starts).astype(np.int64))
    for at in np.flatnonzero(again).tolist():
        open_left, open_right = at > 0 and not again[at - 1], at + 1 < len(again) and not again[at + 1]
        if open_left or open_right:
            digest, (before, after) = int(chunks.digests[at]), chunks.around(at)
            old_before, old_after = around.get(digest) or (chunks.around(first[digest]) if first[digest] < at else (b"", b""))
            start, end = chunks.starts[at], chunks.ends[at]
            if open_left:
                drop[start - _common(before[::-1], old_before[::-1]):start] = True
            if open_right:
                drop[end:end + _common(after, old_after)] = True
    for start, end in np.flatnonzero(np.diff(np.pad(drop.view(np.int8), 1))).reshape(-1, 2):
        if end - start < min_bytes:
            drop[start:end] = False
    return drop


def _whole_characters(data: np.ndarray, drop: np.ndarray) -> np.ndarray:
    """``drop`` without the characters that it holds only a part of."""
    start = np.flatnonzero(data & 0xC0 != 0x80)
    return np.repeat(np.logical_and.reduceat(drop, start), np.diff(np.append(start, len(data))))


def _packed_chunks(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``(part, late, chunks)``: sorted columns of digest, ``doc_id`` and neighbours, by ranges of the digest.

    Of a digest that very many chunks have, all but the first ``_HELD`` come late.
    """
    chunks = np.concatenate(found, axis=1)
    chunks = chunks[:, np.lexsort(chunks[::-1])]
    new = np.flatnonzero(np.append(True, chunks[0, 1:] != chunks[0, :-1]))
    late = np.arange(chunks.shape[1]) - np.repeat(new, np.diff(np.append(new, chunks.shape[1]))) >= _HELD
    for which in (False, True):
        some = chunks[:, late == which]
        part, start = np.unique(some[0] >> 64 - _PART_BITS, return_index=True)
        packed = [some[:, at:to].tobytes() for at, to in zip(start, [*start[1:], some.shape[1]])]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array([which] * len(part), pa.bool_()), pa.array(packed, pa.binary())], ["part", "late", "chunks"])


def _repeated_chunks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Each chunk of ``docs(doc_id, text)`` that a document of smaller ``doc_id`` has too.

    ``first_id`` is the smallest such, and ``edge`` tells that the chunk has other neighbours there
    (``first_beside``). Tasks exchange sorted chunks packed by ranges of their digests. Those of a
    passage that very many documents share pass by one after the other once its first copy is known.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                chunks = Chunks(text.as_py().encode(), min_bytes)
                found.append(np.stack([chunks.digests, np.full(len(chunks.ends), doc_id.as_py(), np.int64), chunks.neighbours()]))
                held += len(chunks.ends)
                if held >= _PACKED:
                    yield from _packed_chunks(found)
                    found, held = [], 0
        if held:
            yield from _packed_chunks(found)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def again(chunks: np.ndarray) -> pa.RecordBatch:
            old = first[:, np.searchsorted(first[0], chunks[0])]
            later = chunks[1] > old[1]
            (digest, doc_id, beside), (_, first_id, first_beside) = chunks[:, later], old[:, later]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc_id, digest, first_id, first_beside, beside != first_beside)], ["doc_id", "digest", "first_id", "first_beside", "edge"])

        rows = itertools.chain.from_iterable(zip(*batch.columns) for batch in batches)
        for (_, late), packed in itertools.groupby(rows, key=lambda row: (row[0].as_py(), row[1].as_py())):
            parts = (np.frombuffer(chunks.as_buffer(), np.int64).reshape(3, -1) for *_, chunks in packed)
            if late:
                yield from map(again, parts)
                continue
            chunks = np.concatenate(list(parts), axis=1)
            first = chunks[:, np.lexsort(chunks[::-1])]
            first = first[:, np.append(True, first[0, 1:] != first[0, :-1])]
            yield again(chunks)

    return (docs.mapInArrow(pack, "part int, late boolean, chunks binary").repartition("part").sortWithinPartitions("part", "late")
            .mapInArrow(match, "doc_id long, digest long, first_id long, first_beside long, edge boolean"))


def _surroundings(packed: DataFrame, min_bytes: int) -> DataFrame:
    """``(digest, before, after)`` of the chunks that ``packed(text, digests, besides)`` asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, digests, besides in zip(*batch.columns):
                chunks, asked = Chunks(zstandard.decompress(text.as_py()), min_bytes), set(zip(digests.as_py(), besides.as_py()))
                found = [(digest, *chunks.around(at)) for at, (digest, beside) in enumerate(zip(chunks.digests.tolist(), chunks.neighbours().tolist())) if (digest, beside) in asked]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found) if found else ((), (), ()), (pa.int64(), pa.binary(), pa.binary()))], ["digest", "before", "after"])

    return packed.mapInArrow(run, "digest long, before binary, after binary").dropDuplicates(["digest"])


def _earlier_chunks(docs: DataFrame, packed: DataFrame, min_bytes: int) -> DataFrame:
    """For each document the digests of its chunks that one of smaller ``doc_id`` has (``earlier``).

    Those with other neighbours than in the first document come with the text around them there
    (``edge``, ``before`` and ``after``, in one order).
    """
    again = stored(_repeated_chunks(docs.where("doc_id is not null"), min_bytes), "repeated-chunks")
    asked = again.where("edge").select("first_id", "digest", "first_beside").distinct().groupBy(F.col("first_id").alias("doc_id")).agg(
        F.collect_list("digest").alias("digests"), F.collect_list("first_beside").alias("besides"))
    around = stored(_surroundings(packed.join(asked, "doc_id").select("text", "digests", "besides"), min_bytes), "passage-ends")
    edges = again.where("edge").select("doc_id", "digest").distinct().join(around, "digest")
    none = F.lit(None).cast("binary")
    rows = edges.select("doc_id", "digest", "before", "after").unionByName(
        again.where("not edge").select("doc_id", "digest", none.alias("before"), none.alias("after")).distinct())
    return rows.groupBy("doc_id").agg(F.collect_list("digest").alias("_earlier"), F.collect_list(F.when(F.col("before").isNotNull(), F.col("digest"))).alias("_edge"),
                                      F.collect_list("before").alias("_before"), F.collect_list("after").alias("_after"))


def remove_repeats(docs: DataFrame, min_bytes: int = 128) -> DataFrame:
    """Cut passages of ``min_bytes`` or more that an earlier document or the same text has before.

    Documents are ordered by ``doc_id``; the first one to hold a passage keeps it. Adds
    ``removed_bytes`` and changes ``text``; other columns stay. A passage goes from its first to its
    last byte in common with the first document that has its outer chunks, but for characters that
    are only partly the same. Repeated passages that touch count as one. Of a text that repeats
    itself without a break, the first round stays. Rows with equal ``doc_id`` are not compared with
    each other, and those without one only with themselves. A null text stays null.
    """
    packed = docs.withColumn("text", pack("text"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    marks = _earlier_chunks(texts, packed.select(F.col("doc_id").cast("long"), "text").where("text is not null"), min_bytes)

    def cut_text(text: bytes | None, *found: list | None) -> dict:
        if text is None:
            return {"text": None, "removed": 0}
        text = zstandard.decompress(text)
        digests, edges, left, right = (f or [] for f in found)
        drop, data = repeated_bytes(text, set(digests), dict(zip(edges, zip(left, right))), min_bytes), np.frombuffer(text, np.uint8)
        if drop.any():
            drop = _whole_characters(data, drop)
        return {"text": data[~drop].tobytes().decode(), "removed": int(drop.sum())}

    @F.arrow_udf("text string, removed long")
    def cut(packed: pa.Array, earlier: pa.Array, edge: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        return each_row(cut_text, pa.struct({"text": pa.string(), "removed": pa.int64()}), packed, earlier, edge, before, after)

    # Spark would run a deterministic function a second time for a filter on its result
    cut = cut.asNondeterministic()
    done = packed.join(marks, "doc_id", "left").withColumn("_cut", cut("text", "_earlier", "_edge", "_before", "_after"))
    return done.select(*(F.col("_cut.text").alias(c) if c == "text" else c for c in docs.columns if c != "removed_bytes"), F.col("_cut.removed").alias("removed_bytes"))

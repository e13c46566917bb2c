"""Stretches of text that repeat a short unit of words, found on a grammar of the word sequence.

Recompression turns the words into levels of ever longer symbols: rounds that join equal
neighbours into blocks alternate with rounds that join pairs. Equal stretches get equal
symbols but for a few at their ends, so how far two places agree is read off the levels in a
logarithmic number of steps. A run of at least four periods ``q`` covers four neighbouring
multiples of ``q``, so only places where the words at four such grid points agree are extended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that share one grammar; a longer text has one of its own.
BLOCK_BYTES = 1 << 20
#: A run has at least this many words, and at least this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers that are equal where both parts are equal; parts lie in 0 to 2^31."""
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]


class Grammar:
    """Levels of a word sequence; each has symbol names, their starts and whether blocks follow."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        names, starts = words, np.arange(len(words) + 1)
        coins = np.random.default_rng(7)
        self.levels = [(names, starts)]
        kinds = 0
        while kinds < len(names):
            if len(self.levels) % 2:  # equal neighbours become one block
                first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
                names = _names(names[first], np.diff(np.append(first, len(names))))
            else:  # a left symbol before a right one becomes a pair
                left = coins.integers(0, 2, int(names.max()) + 1, np.int8)[names] == 1
                pair = left[:-1] & ~left[1:]
                first = np.flatnonzero(~np.append(False, pair))
                second = np.append(names[1:] + 1, 0)
                second[~np.append(pair, False)] = 0
                names = _names(names[first], second[first])
            starts, kinds = np.append(starts[first], self.size), int(names.max()) + 1
            self.levels.append((names, starts))

    def mirrored(self) -> "Grammar":
        """The same grammar read from the end of the sequence."""
        other = object.__new__(Grammar)
        other.size = self.size
        other.levels = [(names[::-1], self.size - starts[::-1]) for names, starts in self.levels]
        return other

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from positions ``a`` on equal those from ``b`` on, for each pair of places."""
        at, to, begin = a.copy(), b.copy(), a
        top = len(self.levels) - 1
        climbing = np.arange(len(a))
        for level in range(top):
            climbing = self._advance(level, at, to, climbing, self.levels[level + 1][1])
        for level in range(top, -1, -1):
            self._advance(level, at, to, np.arange(len(a)), None)
        return at - begin

    def _advance(self, level: int, at: np.ndarray, to: np.ndarray, rows: np.ndarray, goal: np.ndarray | None) -> np.ndarray:
        """Move the places of ``rows`` over equal symbols of a level; returns the rows that reached ``goal``."""
        names, starts = self.levels[level]
        blocks = self.levels[level + 1][1] if level % 2 == 0 and level + 1 < len(self.levels) else starts
        reached = []
        while len(rows):
            if goal is not None:
                done = (goal[np.searchsorted(goal, at[rows])] == at[rows]) & (goal[np.searchsorted(goal, to[rows])] == to[rows])
                reached.append(rows[done])
                rows = rows[~done]
            i, j = np.searchsorted(starts, at[rows]), np.searchsorted(starts, to[rows])
            inside = (starts[i] == at[rows]) & (starts[j] == to[rows]) & (i < len(names)) & (j < len(names))
            rows, i, j = rows[inside], i[inside], j[inside]
            same = names[i] == names[j]
            rows = rows[same]
            a, b = at[rows], to[rows]
            step = np.minimum(blocks[np.searchsorted(blocks, a, "right")] - a, blocks[np.searchsorted(blocks, b, "right")] - b)
            at[rows] += step
            to[rows] += step
        return np.concatenate(reached) if reached else rows


#: Sixteenths of a period at which grid points are compared once more before they are extended.
_BETWEEN = (8, 15, 4, 12, 1, 6, 10, 2, 14)


def _grid_chains(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``(first, last, period)``: grid points of which each equals the next three, as chains."""
    found = []
    for period in range(1, longest // MIN_PERIODS + 1):
        grid = words[::period]
        equal = grid[1:] == grid[:-1]
        point = np.flatnonzero(equal[2:] & equal[1:-1] & equal[:-2])
        for between in _BETWEEN[:period]:  # a run also agrees between its grid points
            if not len(point):
                break
            at = point * period + period * between // 16
            point = point[(words[at] == words[at + period]) & (words[at] == words[at + 2 * period])]
        if len(point):
            edge = np.flatnonzero(np.diff(point) > 1)
            first, last = point[np.append(0, edge + 1)], point[np.append(edge, len(point) - 1)]
            found.append(np.column_stack([first, last, np.full(len(first), period)]))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in a sequence of word numbers, by start and period.

    ``longest`` bounds the length of a run, where the sequence holds several texts that
    numbers without an equal keep apart.
    """
    chains = _grid_chains(words, len(words) if longest is None else longest)
    if not len(chains):
        return np.zeros((0, 3), np.int64)
    forward = Grammar(words)
    backward, found = forward.mirrored(), []
    while len(chains):
        first, last, period = chains.T
        at = first * period
        end = at + forward.agreement(at, at + period)
        start = at - backward.agreement(len(words) - at, len(words) - at - period)
        found.append(np.column_stack([start, end + period - start, period]))
        # the rest of a chain can lie in other runs of the same period
        first = np.maximum(first + 1, -(-end // period))
        chains = np.column_stack([first, last, period])[first <= last]
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]
    # multiples of the smallest period give the same stretch
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, about ``BLOCK_BYTES`` at a time."""
    block, size = [], 0
    for text in texts:
        data = (text.as_py() or "").encode()
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data.split())
        size += len(data)
    if block:
        yield block


def _runs_of_texts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs, the text that each is in, and where the texts start in the joined sequence."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts])
    offsets = np.append(0, np.cumsum(sizes + 1))
    joined = np.empty(offsets[-1], np.int64)
    for words, at in zip(texts, offsets):
        joined[at:at + len(words)] = [numbers.setdefault(w, len(numbers)) for w in words]
    joined[offsets[1:] - 1] = len(numbers) + np.arange(len(texts))
    longest = int(sizes.max())
    chains = _grid_chains(joined, longest)
    # only texts with a candidate enter the grammar
    chosen = np.unique(np.searchsorted(offsets, chains[:, 0] * chains[:, 2], "right") - 1)
    if not len(chosen):
        return np.zeros((0, 3), np.int64), chosen, offsets
    parts = [joined[offsets[i]:offsets[i + 1]] for i in chosen]
    runs = find_runs(np.concatenate(parts), longest)
    begin = np.cumsum([0, *map(len, parts)])
    part = np.searchsorted(begin, runs[:, 0], "right") - 1
    runs[:, 0] += offsets[chosen[part]] - begin[part]
    return runs, chosen[part], offsets


def collapse(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each text and keep only the first period of each.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are runs without ASCII
    white space. A run is a stretch of words with smallest period ``q``, of at least 6 words
    and ``4 * q`` words, that can't be extended on either side. Returns one row per input row:
    ``doc_id``, ``runs`` (array of ``start, length, period`` in words, by start and period) and
    ``collapsed``, the words outside the later periods of any run, joined by one space. Null,
    empty and blank texts have no runs and an empty ``collapsed``; repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in _blocks(batch.column(1)):
                runs, text, offsets = _runs_of_texts(texts)
                change = np.zeros(offsets[-1] + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                dropped = np.cumsum(change) > 0
                collapsed = [b" ".join(words) for words in texts]
                for i in np.unique(text):
                    gone = dropped[offsets[i]:offsets[i + 1] - 1].tolist()
                    collapsed[i] = b" ".join(w for w, g in zip(texts[i], gone) if not g)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(runs[:, 0] - offsets[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                               fields=list(RUNS.value_type)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])
                row += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

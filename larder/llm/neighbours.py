"""Approximate nearest neighbours by windows on several shifted Hilbert curves."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored

#: Projected dimensions and bits for each; a key fits in 64 bits.
_DIMENSIONS, _BITS = 12, 5
#: Vectors whose keys set the ranges of each curve.
_SAMPLE = 20_000
#: Most vectors, and most queries, that one task compares at a time.
_BLOCK = 4096


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Positions on the Hilbert curve of points with ``_BITS``-bit integer coordinates."""
    x = points.T.astype(np.uint64).copy()
    for bit in range(_BITS - 1, 0, -1):  # undo the rotations, from the largest cubes to the smallest
        high, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for axis in x:
            flip = (axis & high) != 0
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            if axis is not x[0]:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(_BITS - 1, 0, -1):
        turn ^= np.where(x[-1] & np.uint64(1 << bit), np.uint64((1 << bit) - 1), 0).astype(np.uint64)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(_BITS - 1, -1, -1):
        for axis in x:
            key = key << np.uint64(1) | axis >> np.uint64(bit) & np.uint64(1)
    return key


class Curves:
    """Several Hilbert orderings of random projections, each shifted by a random offset."""

    def __init__(self, size: int, curves: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self._axes = [np.linalg.qr(random.normal(size=(size, size)))[0][:, :_DIMENSIONS] * math.sqrt(size) for _ in range(curves)]
        self._shifts = random.uniform(-0.5, 0.5, (curves, min(size, _DIMENSIONS)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Keys of each vector (row) on each curve (column); only directions count."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        cells = [np.clip((unit @ axes + shift + 3) / 6 * (1 << _BITS), 0, (1 << _BITS) - 1) for axes, shift in zip(self._axes, self._shifts)]
        return np.stack([hilbert_keys(c.astype(np.int64)) for c in cells], axis=1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, curves: int = 12, ranges: int = 32, reach: int = 2) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query.

    Both frames hold ``vec_id`` and ``embedding``; a query's own ``vec_id`` is no candidate.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, ties to the smaller ``vec_id``.
    Vectors that are null, zero, or hold a null or non-finite component take no part.

    Each curve is cut into ``ranges`` of equal numbers of vectors, by the keys of a bounded
    sample. A query looks at its own range and ``reach`` more on either side of every curve, and
    the cosines of what it meets there are exact. The window is a share of all vectors: recall
    then does not fall as their number grows, while the work for a query grows with it. The
    defaults suit vectors without any structure; clustered ones need fewer curves and a smaller
    reach. Ranges are split into blocks of bounded size, so none has to fit in one task.
    """
    usable = "embedding is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf')) and exists(embedding, x -> x != 0)"
    tidy = lambda frame: frame.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(usable)
    vectors, queries = tidy(vectors), tidy(queries)
    total = vectors.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], result)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= (1 << 20) * min(1.0, _SAMPLE / total)).limit(2 * _SAMPLE)
    known = np.array(sample.select("embedding").toPandas()["embedding"].tolist() or [vectors.first()["embedding"]])
    lines = Curves(known.shape[1], curves)
    bounds = np.quantile(lines.keys(known).astype(float), np.arange(1, ranges) / ranges, axis=0)
    blocks = max(1, math.ceil(total / ranges / _BLOCK))

    def placed(frame: DataFrame, search: bool) -> DataFrame:
        """One row for each range that a vector lies in, or that a query looks at."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 1024):
                    part = batch.slice(at, 1024)
                    keys = lines.keys(np.array(part.column(1).to_pylist())).astype(float)
                    block = np.zeros(len(part), np.int64) if search else part.column(0).to_numpy() // 7 % blocks
                    for curve in range(curves):
                        cell = np.searchsorted(bounds[:, curve], keys[:, curve], "right")
                        for step in range(-reach, reach + 1) if search else (0,):
                            row = np.flatnonzero((cell + step >= 0) & (cell + step < ranges))
                            for b in range(blocks) if search else (0,):
                                yield pa.RecordBatch.from_arrays([pa.array(((curve * ranges + cell + step) * blocks + block + b)[row]), *(c.take(pa.array(row)) for c in part.columns)], ["cell", "vec_id", "embedding"])

        return frame.mapInArrow(run, "cell long, vec_id long, embedding array<double>")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            data, ids = np.array(right["embedding"].tolist()), right["vec_id"].to_numpy()
            norms = np.sqrt((data * data).sum(axis=1))
            for at in range(0, len(left), 256):
                part = left.iloc[at:at + 256]
                asked = np.array(part["embedding"].tolist())
                size = np.sqrt((asked * asked).sum(axis=1))
                cosine = asked @ data.T / size[:, None] / norms
                cosine[part["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                least = np.partition(cosine, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))] - 1e-9
                q, v = np.nonzero((cosine >= least[:, None]) & np.isfinite(cosine))
                score = (asked[q] * data[v]).sum(axis=1) / (size[q] * norms[v])  # equal vectors score equally
                best = pd.DataFrame({"query_id": part["vec_id"].to_numpy()[q], "vec_id": ids[v], "score": score})
                found.append(best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    met = placed(queries, True).groupBy("cell").cogroup(placed(vectors, False).groupBy("cell")).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return stored(met, "candidates").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

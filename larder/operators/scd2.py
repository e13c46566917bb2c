"""Versioned history (slowly changing dimension, type 2).

Every distinct (key, timestamp) is a version valid on ``[active_from, active_to)``; the
newest version of a key stays open until the far-future :data:`OPEN_END`. Closing the old
version and opening the new one happen in the same step, so no load order can lose one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.timefmt import open_end


def scd2_intervals(versions: DataFrame, keys: Sequence[str], ts: str = "active_from",
                   to_col: str = "active_to") -> DataFrame:
    """Add ``active_to`` = next greater ``ts`` of the same key, else the open end.

    ``versions`` must hold one row per (keys, ts). The window is per key; versions of one
    key are few, so partitions stay small even when one key has many rows elsewhere.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts))
    return versions.withColumn(to_col, F.coalesce(F.lead(ts).over(w), open_end()))


def scd2_merge(history: DataFrame | None, changes: DataFrame, keys: Sequence[str],
               ts: str = "active_from", to_col: str = "active_to") -> DataFrame:
    """Merge new versions into a history and recompute the intervals of touched keys only.

    Untouched keys pass through unchanged; touched keys are rebuilt from their full
    history plus the changes, deduplicated on (keys, ts).
    """
    changes = changes.dropDuplicates([*keys, ts])
    if history is None:
        return scd2_intervals(changes, keys, ts, to_col)
    touched = changes.select(*keys).distinct()
    untouched = history.join(touched, list(keys), "left_anti")
    rebuilt = (history.join(touched, list(keys), "left_semi").drop(to_col)
               .unionByName(changes.select(*[c for c in history.columns if c != to_col]))
               .dropDuplicates([*keys, ts]))
    return untouched.unionByName(scd2_intervals(rebuilt, keys, ts, to_col).select(*history.columns))

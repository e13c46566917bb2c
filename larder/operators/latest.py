"""Top-1 per key (``DISTINCT ON``): keep one row per key under an ordering.

Written as ``row_number() == 1`` over a key window, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle: each map task already keeps only its best row per
key, so a key holding a third of all rows costs one row per task in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order_by`` (give explicit asc/desc columns)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_by_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]) -> DataFrame:
    """Keep the row with the greatest ``order_cols`` (compared left to right) per key."""
    return first_by_key(df, keys, [c.desc_nulls_last() for c in _cols(order_cols)])


def distinct_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys``: for sources whose rows equal in these columns are copies."""
    return df.dropDuplicates(list(keys))

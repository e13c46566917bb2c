"""Sampling of documents so that sources, languages and topics meet target shares of the tokens."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored


def topic() -> Column:
    """A coarse topic of ``text`` by its form: ``table``, ``list``, ``dialogue`` or ``prose``."""
    text = F.col("text").cast("string")
    return (F.when(text.contains(" | "), "table").when(text.rlike(r"(?m)^\s*[-*•]\s"), "list")
            .when(text.rlike(r"[?!]\s"), "dialogue").otherwise("prose"))


def tempered(cells: DataFrame, column: str, power: float, size: float | None = None) -> DataFrame:
    """Target shares of ``column``: its shares of the tokens raised to ``power``, which lifts rare values.

    With ``size``, the share of all tokens that a sample takes, no target asks for more than 95 % of
    a value's tokens; the other values share what is left.
    """
    values = cells.groupBy(column).agg(F.sum("tokens").alias("_tokens")).withColumn("_share", F.pow("_tokens", F.lit(power)))
    everything = Window.partitionBy()
    values = values.select(column, (F.col("_share") / F.sum("_share").over(everything)).alias("share"),
                           (F.col("_tokens") / F.sum("_tokens").over(everything) * 0.95 / (size or 1)).alias("_most"))
    if size is None:
        return values.drop("_most")
    before = Window.orderBy(F.desc(F.col("share") / F.col("_most")), column).rowsBetween(Window.unboundedPreceding, -1)  # the scarcest first
    left, others = 1 - F.coalesce(F.sum("_most").over(before), F.lit(0.0)), 1 - F.coalesce(F.sum("share").over(before), F.lit(0.0))
    values = values.withColumn("_scarce", F.col("share") * left > F.col("_most") * others)
    left = 1 - F.coalesce(F.sum(F.when(F.col("_scarce"), F.col("_most"))).over(everything), F.lit(0.0))
    others = F.sum(F.when(~F.col("_scarce"), F.col("share"))).over(everything)
    return values.select(column, F.when(F.col("_scarce"), F.col("_most")).otherwise(F.col("share") * left / others).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01, max_rounds: int = 20, size: float | None = None) -> DataFrame:
    """Iterative proportional fitting: add ``weight`` to ``cells`` so that every margin meets its target.

    ``cells`` holds one row per combination with its ``tokens``; ``targets[column]`` gives a
    ``share`` for each value of that column. Each round scales the weights to one margin after the
    other, until no margin is off by more than ``tolerance``. A value without a target gets weight 0.
    With ``size``, the share of all tokens that a sample takes, no combination weighs more than all
    its tokens do in that sample, and the others make up for it.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    weight = F.least("weight", F.col("tokens") / (total * size)) if size else F.col("weight")
    for column, target in targets.items():
        cells = cells.join(target.select(column, F.col("share").alias(f"_want_{column}")), column, "left")
    columns, cells = cells.columns, cells.withColumn("weight", F.col("tokens") / total)
    for _ in range(max_rounds):
        for column in targets:
            factor = F.try_divide(f"_want_{column}", F.sum(weight).over(Window.partitionBy(column)))
            cells = cells.withColumn(f"_by_{column}", F.coalesce(factor, F.lit(0.0))).withColumn("weight", F.col("weight") * F.col(f"_by_{column}"))
        cells = stored(cells, "raked")
        off = cells.where("weight > 0").agg(*(F.max(F.abs(F.col(f"_by_{column}") - 1)) for column in targets)).first()
        cells = cells.select(*columns, "weight")
        if max(x or 0.0 for x in off) <= tolerance:
            break
    cells = cells.drop(*(f"_want_{column}" for column in targets))
    return cells.withColumn("weight", weight)


MARGINS = ["source", "lang", "topic"]


def _cells(docs: DataFrame) -> DataFrame:
    """Words of the documents by source, language and topic, null being a value of its own."""
    return docs.where("n_tokens > 0").groupBy(*(F.coalesce(c, F.lit("(none)")).alias(f"_{c}") for c in MARGINS)).agg(
        F.sum("n_tokens").alias("tokens"), F.sum(F.col("n_tokens") * F.col("probability")).alias("expected"))


def mix(docs: DataFrame, power: float = 0.7, size: float = 0.5, seed: int = 0) -> DataFrame:
    """Add each document's probability of being sampled and whether it is.

    Takes ``doc_id``, ``text``, ``source`` and ``lang``; null sources and languages are values of
    their own. Adds ``topic``, ``n_tokens`` (words), ``probability`` and ``sampled``, in place of
    columns with these names. Probabilities are in proportion to the raked weight per token, and the
    sample is expected to hold the share ``size`` of all tokens. A value too rare for its target is
    taken nearly whole, see :func:`tempered`. The draw hashes ``doc_id`` and ``text``, so it can be
    repeated, and equal rows share it; texts without words are never sampled. An empty table gives an empty one.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    docs = docs.drop("probability", "sampled").withColumns({"n_tokens": words.cast("long"), "topic": topic()})
    keys = [f"_{c}" for c in MARGINS]
    cells = stored(_cells(docs.withColumn("probability", F.lit(1.0))).drop("expected"), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    weights = rake(cells, {k: stored(tempered(cells, k, power, size), "target") for k in keys}, size=size)
    rates = stored(weights.select(*keys, F.least(F.lit(1.0), F.col("weight") * (total * size) / F.col("tokens")).alias("probability")), "rates")
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    done = docs.withColumns({f"_{c}": F.coalesce(c, F.lit("(none)")) for c in MARGINS}).join(rates, keys, "left")
    done = done.withColumn("probability", F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0))
    return done.withColumn("sampled", draw < F.col("probability")).drop(*keys)


def shares(mixed: DataFrame, power: float = 0.7) -> DataFrame:
    """What :func:`mix` made of each value of a margin: its tempered ``target`` share, the ``expected`` share
    of the sample's tokens, and the part of the value's tokens that is ``taken``; near 1 where the target can't be met."""
    cells = stored(_cells(mixed), "mixed-cells")
    parts = [cells.groupBy(F.lit(c).alias("margin"), F.col(f"_{c}").alias("value")).agg(F.sum("tokens").alias("tokens"), F.sum("expected").alias("expected"))
             .join(tempered(cells, f"_{c}", power).toDF("value", "target"), "value") for c in MARGINS]
    everything = Window.partitionBy("margin")
    return reduce(DataFrame.unionByName, parts).select(
        "margin", "value", "target", F.try_divide(F.col("expected"), F.sum("expected").over(everything)).alias("expected"),
        (F.col("expected") / F.col("tokens")).alias("taken"))

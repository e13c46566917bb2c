"""Prepare a training corpus: language, near duplicates, repeated passages, mixture, tokens.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that it keeps. ``run``
writes the result of each stage to shared storage and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import chunks, language, mixing, pieces, simhash
from larder.llm.common import stored
from larder.llm.jobs import piece_model


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; the others get the recognised one."""
    found = language.identify(docs, language.train(docs, piece_model()))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; documents of which nothing is left go."""
    cut = chunks.remove_repeats(docs)
    return cut.where(F.length(F.trim("text")) > 0).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def sample_mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixing.mix(docs).where("sampled").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add each document's token ids, packed as little-endian unsigned 32-bit integers."""
    return pieces.encode(docs, piece_model())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", sample_mixture),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of ``base_dir`` after all stages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"stage-{name}")
    return docs

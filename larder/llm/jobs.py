"""Jobs over the corpus tables: each reads one table from a folder and applies one operator.

A job returns one row per document, page or neighbour. Texts are summarised by digests and
counts; the operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import chunks, jaccard, language, mixing, neighbours, ngrams, pages, pieces, quality, repeats, simhash


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document by its id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def piece_model() -> str:
    """The sentencepiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it is in."""
    groups = simhash.near_duplicate_groups(_table(spark, base, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each document, whether it is too short or repetitive, and the rules' verdict."""
    counts = quality.text_counts(_table(spark, base, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.apply_rules(counts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"), "failed_rules")


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document, learned from the labelled documents outside fold 2 of 4."""
    docs = _table(spark, base, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    model = language.train(docs.where("not held_out"), piece_model())
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    encoded = pieces.encode(_table(spark, base, "documents").select("doc_id", "text"), piece_model())
    return pieces.decode(encoded, piece_model()).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probabilities of each document under models of the documents outside fold 2 of 7."""
    docs = _table(spark, base, "documents").select("doc_id", "text", (_fold(7) == 2).alias("held_out"))
    return ngrams.score(docs, docs.where("not held_out"))


def mixture_sample(spark: SparkSession, base: str) -> DataFrame:
    """Each document's probability in a sample that evens out sources, languages and topics."""
    return mixing.mix(_table(spark, base, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _table(spark, base, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each page and its length."""
    found = pages.extract(_table(spark, base, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Each document without the passages that earlier documents have, and how many bytes went."""
    return chunks.remove_repeats(_table(spark, base, "documents").select("doc_id", "text"))


def long_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document lies in strings of 100 bytes that occur earlier, and the digest of the rest."""
    cut = repeats.remove_earlier_strings(_table(spark, base, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Size of each document's set of four-word shingles and the group of sets that are 85 % alike."""
    return jaccard.similar_groups(_table(spark, base, "documents"), shingle_words=4, percent=85)

"""Approximate dashboards over the whole order history.

Each metric is a mergeable sketch or a partial aggregate, so map tasks reduce their rows
before the shuffle and no group is ever gathered whole: HyperLogLog sketches for distinct
customers, Greenwald-Khanna summaries (``percentile_approx``) for delivery-time quantiles,
and a hash-aggregated product total followed by a top-k (never a full sort) for the most
ordered products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.timefmt import minutes_between, parse_ts
from larder.plans.analytics import closed_states, latest_deliveries
from larder.sources.tables import load_sources

# HyperLogLog size: 2^12 registers give ~1.6% relative standard error, and small groups
# stay in the sketch's exact coupon mode.
HLL_LG_CONFIG_K = 12
# Rank accuracy of the quantile summaries: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTERS = 20
# A product must hold at least this share of all quantity to be listed.
HEAVY_HITTER_MIN_SHARE = 0.005


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per restaurant and month of CLOSED orders."""
    s = closed_states(load_sources(spark, base_dir).order_docs).withColumn("ts", parse_ts("date_text"))
    g = s.groupBy("restaurant_id", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"))
    return g.select("restaurant_id", "year", "month",
                    F.hll_sketch_estimate("sketch").cast("bigint").alias("customers_approx"))


def approx_delivery_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile of delivery minutes per restaurant and month."""
    src = load_sources(spark, base_dir)
    states = closed_states(src.order_docs).select(
        F.col("order_key").alias("order_id"), "restaurant_id", parse_ts("date_text").alias("ots"))
    d = (latest_deliveries(src.delivery_feed).join(states, "order_id", "inner")
         .withColumn("minutes", minutes_between(F.col("ots"), parse_ts("delivery_ts"))))
    g = d.groupBy("restaurant_id", F.year("ots").alias("year"), F.month("ots").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("minutes", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    return g.select("restaurant_id", "year", "month", "deliveries",
                    F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"))


def approx_heavy_hitter_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most-ordered products of all time (up to 20, each at least 0.5% of all quantity)."""
    s = closed_states(load_sources(spark, base_dir).order_docs)
    items = (s.select(F.explode("order_items").alias("i"))
             .where(F.col("i.quantity").isNotNull() & F.col("i.id").isNotNull())
             .select(F.col("i.id").alias("product_id"), F.col("i.quantity").cast("bigint").alias("q")))
    per_product = items.groupBy("product_id").agg(F.sum("q").alias("quantity_approx"))
    total = items.agg(F.sum("q")).first()[0] or 0
    return (per_product.where(F.col("quantity_approx") >= F.lit(total * HEAVY_HITTER_MIN_SHARE))
            .orderBy(F.col("quantity_approx").desc(), F.col("product_id").asc()).limit(HEAVY_HITTERS))

"""Rows that are easy to lose without an error: larger lists, other cursor forms, null ratings."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from larder.operators.paging import with_global_position
from larder.plans import model, models, staging
from larder.sources.tables import load_sources


def test_positions_of_a_large_list_are_complete(spark):
    rows = spark.range(400_000).select(F.sha1(F.col("id").cast("string")).alias("key"), "id")
    found = with_global_position(rows, ["key"], partitions=8)
    assert found.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first() == (0, 399_999, 400_000)


def test_cursor_forms_read_the_same_rows(spark, sf001):
    orders = load_sources(spark, sf001).order_docs
    plain, iso = (staging.documents_since(orders, f"2023-03-05{mark}12:00:00").count() for mark in " T")
    assert plain == iso > 0


def test_every_delivery_is_valid_or_rejected(spark, odd):
    flags = model.delivery_records(load_sources(spark, odd).delivery_feed)
    assert flags.where("is_valid is null").count() == 0
    assert flags.where("not is_valid and rate is null").count() > 0


def test_delivery_with_disagreeing_pulls_is_in_one_window(spark, sf001):
    feed = load_sources(spark, sf001).delivery_feed
    one = feed.limit(1).withColumn("delivery_ts", F.lit("2023-01-01 10:00:00"))
    later = one.withColumn("delivery_ts", F.lit("2023-01-02 10:00:00")).withColumn("pulled_at", F.col("pulled_at") + F.expr("interval 1 day"))
    days = [datetime(2023, 1, 1) + timedelta(days=d) for d in range(3)]
    assert [staging.deliveries_in_window(one.union(later), a, b).count() for a, b in zip(days, days[1:])] == [0, 1]


def test_forecast_covers_the_whole_history(spark, sf001):
    history = models.delivery_features(load_sources(spark, sf001)).select("restaurant_id", "hour").distinct().count()
    assert models.delivery_duration_forecast(spark, sf001).count() == history

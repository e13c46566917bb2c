"""Streaming jobs: equal to their batch results, restartable from the checkpoint, and
not dropping late files."""

import os
import tempfile

from pyspark.sql import functions as F

from larder.plans import loyalty
from larder.streaming import jobs as sj
from larder.sources.tables import load_sources
from tests.compare import assert_same_rows


def test_dedup_deliveries(spark, odd):
    assert_same_rows(sj.stream_dedup_deliveries(spark, odd), odd, sj.STREAM_DEDUP_DELIVERIES_SQL)


def test_tables_stored_as_folders(spark, odd, tmp_path):
    """A table of several part files streams like the same table in one file."""
    spark.read.parquet(f"{odd}/delivery_feed.parquet").repartition(3).write.parquet(str(tmp_path / "delivery_feed.parquet"))
    assert_same_rows(sj.stream_dedup_deliveries(spark, str(tmp_path)), odd, sj.STREAM_DEDUP_DELIVERIES_SQL)


def test_latest_order_state(spark, odd):
    assert_same_rows(sj.stream_latest_order_state(spark, odd), odd, sj.STREAM_LATEST_ORDER_STATE_SQL)


def test_courier_daily_counts(spark, odd):
    assert_same_rows(sj.stream_courier_daily_counts(spark, odd), odd, sj.STREAM_COURIER_DAILY_COUNTS_SQL)


def test_bonus_lines(spark, odd):
    assert_same_rows(sj.stream_bonus_lines(spark, odd), odd, loyalty.BONUS_TRANSACTION_LINES_SQL)


def _land(df, landing, table, parts):
    """Append ``df`` to the table's landing folder as ``parts`` separate deliveries of files."""
    rows = df.withColumn("__part", F.monotonically_increasing_id() % parts)
    for p in range(parts):
        rows.where(f"__part = {p}").drop("__part").coalesce(1).write.mode("append").parquet(
            os.path.join(landing, table))


def test_restart_from_checkpoint_with_late_files(spark, sf001):
    src = load_sources(spark, sf001)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # newest pulls land first; older pulls of the same deliveries arrive later
    newest = src.delivery_feed.orderBy("pulled_at", ascending=False)
    _land(newest.limit(2000), landing, "delivery_feed", 2)
    first = sj.dedup_deliveries(spark, landing, root, files_per_batch=1, folders=True)
    assert first.count() > 0
    _land(newest.offset(2000), landing, "delivery_feed", 3)
    final = sj.dedup_deliveries(spark, landing, root, files_per_batch=1, folders=True)
    assert_same_rows(final, sf001, sj.STREAM_DEDUP_DELIVERIES_SQL)
    again = sj.dedup_deliveries(spark, landing, root, files_per_batch=1, folders=True)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, final.collect()))


def test_unified_rows_round_trip_exactly(spark):
    """Source rows survive the unified stream's JSON encoding, microseconds and cents included."""
    from datetime import datetime
    from decimal import Decimal

    from larder.sources.tables import SOURCE_SCHEMAS

    deliveries = spark.createDataFrame(
        [("o1", "2023-01-02 10:00:00", "d1", "c1", "Main St 1", "2023-01-02 10:30:00", 5,
          Decimal("123.45"), Decimal("0.01"), datetime(2023, 1, 2, 11, 0, 0, 123457)),
         (None, None, "d2", None, "quote \" and \\ slash", None, None, None, None, datetime(2023, 1, 3))],
        SOURCE_SCHEMAS["delivery_feed"])
    restaurants = spark.createDataFrame(
        [("r1", "Café", [("p1", "Soup", Decimal("5.10"))], "2023-01-01 00:00:00"), ("r2", None, None, None)],
        SOURCE_SCHEMAS["restaurant_docs"])
    tagged = sj.tag_rows(deliveries, "delivery_feed").unionByName(sj.tag_rows(restaurants, "restaurant_docs"))
    back = sj.split_sources(tagged)
    assert sorted(back.delivery_feed.collect(), key=str) == sorted(deliveries.collect(), key=str)
    assert sorted(back.restaurant_docs.collect(), key=str) == sorted(restaurants.collect(), key=str)
    assert back.order_docs.count() == 0

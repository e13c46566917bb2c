"""The paged REST reader loses and repeats nothing, by pages or by time slices."""

import json
from decimal import Decimal

from larder.sources.rest import PagedApiDataSource, time_slices
from tests import fake_api


def test_offset_pages_across_partitions(spark):
    spark.dataSource.register(PagedApiDataSource)
    df = (spark.read.format("paged_api").schema("_id string, name string")
          .option("url", "http://api.invalid/couriers").option("partitions", 3)
          .option("headers", '{"X-API-KEY": "made-up-key"}')
          .option("fetcher", "tests.fake_api:couriers").load())
    rows = df.collect()
    assert sorted(r["_id"] for r in rows) == sorted(r["_id"] for r in fake_api.COURIERS)
    assert df.rdd.getNumPartitions() == 3


def test_time_slices_partition_the_range():
    s = time_slices("2023-01-01 00:00:00", "2023-01-02 00:00:00", 7)
    assert s[0][0] == "2023-01-01 00:00:00" and s[-1][1] == "2023-01-02 00:00:00"
    assert all(a[1] == b[0] for a, b in zip(s, s[1:]))


def test_time_window_reads_each_record_once(spark):
    spark.dataSource.register(PagedApiDataSource)
    df = (spark.read.format("paged_api").schema("delivery_id string, delivery_ts string")
          .option("url", "http://api.invalid/deliveries").option("partitions", 5)
          .option("from", "2023-01-01 00:00:00").option("to", "2023-01-02 00:00:00")
          .option("fetcher", "tests.fake_api:deliveries").load())
    got = [r["delivery_id"] for r in df.collect()]
    want = [r["delivery_id"] for r in fake_api.DELIVERIES if r["delivery_ts"] < "2023-01-02 00:00:00"]
    assert sorted(got) == sorted(want) and len(got) == len(set(got))


def test_open_time_range(spark):
    spark.dataSource.register(PagedApiDataSource)
    df = (spark.read.format("paged_api").schema("delivery_id string, delivery_ts string")
          .option("url", "http://api.invalid/deliveries").option("partitions", 3)
          .option("from", "2023-01-01 10:00:00").option("fetcher", "tests.fake_api:deliveries").load())
    want = [r["delivery_id"] for r in fake_api.DELIVERIES if r["delivery_ts"] >= "2023-01-01 10:00:00"]
    assert sorted(r["delivery_id"] for r in df.collect()) == sorted(want)


def test_exact_amounts_after_failed_requests(spark):
    spark.dataSource.register(PagedApiDataSource)
    df = (spark.read.format("paged_api").schema("id string, sum decimal(14,2)").option("partitions", 1)
          .option("url", "http://api.invalid/sums").option("fetcher", "tests.fake_api:unsteady").load())
    assert {r["id"]: r["sum"] for r in df.collect()} == {"a": Decimal("12.35"), "b": Decimal("7.00"), "c": None}


def test_restarted_stream_reads_each_record_once(spark, tmp_path):
    spark.dataSource.register(PagedApiDataSource)

    def follow(upto):
        stream = (spark.readStream.format("paged_api").schema("delivery_id string, delivery_ts string")
                  .option("url", "http://api.invalid/deliveries").option("partitions", 3).option("time_field", "delivery_ts").option("sort_field", "delivery_id")
                  .option("from", "2023-01-01 00:00:00").option("params", json.dumps({"upto": upto}))
                  .option("fetcher", "tests.fake_api:growing").load())
        query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).start(str(tmp_path / "out"))
        query.processAllAvailable()
        query.stop()
        return sorted(r["delivery_id"] for r in spark.read.parquet(str(tmp_path / "out")).collect())

    for upto in ("2023-01-01 05:12:00", "2023-01-01 05:12:00", "2023-01-01 10:24:00", "2023-01-02 00:00:00"):
        latest = max(r["delivery_ts"] for r in fake_api.DELIVERIES if r["delivery_ts"] <= upto)
        assert follow(upto) == sorted(r["delivery_id"] for r in fake_api.DELIVERIES if r["delivery_ts"] < latest)

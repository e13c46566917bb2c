"""Learned models, checked on held-out (newest) data."""


from pyspark.sql import functions as F

from larder.plans import models as md
from larder.sources.tables import load_sources


def test_rating_model_beats_mean_on_held_out(spark, sf001):
    f = md.delivery_features(load_sources(spark, sf001))
    _, train, scored = md.fit_rating_model(f)
    mean = train.agg(F.avg("rate")).first()[0]
    r = scored.agg(F.avg(F.abs(F.col("rate") - F.col("predicted_rate"))).alias("mae"),
                   F.avg(F.abs(F.col("rate") - F.lit(mean))).alias("base"),
                   F.min("predicted_rate").alias("lo"), F.max("predicted_rate").alias("hi")).first()
    assert r["mae"] < r["base"]
    assert 1.0 <= r["lo"] and r["hi"] <= 5.0


def test_cancellation_probabilities_are_calibrated_on_held_out(spark, sf001):
    f = md.order_features(load_sources(spark, sf001)).where(F.col("final_status").isin("CLOSED", "CANCELLED"))
    train, test = md._split(f, "order_time")
    _, scored = md.fit_cancellation_model(train, test)
    share = train.agg(F.avg("label")).first()[0]
    r = scored.agg(F.avg("p_cancel").alias("p"), F.avg("label").alias("rate"), F.avg(F.pow(F.col("p_cancel") - F.col("label"), 2)).alias("error"),
                   F.avg(F.pow(F.lit(share) - F.col("label"), 2)).alias("constant")).first()
    assert abs(r["p"] - r["rate"]) < 0.05
    assert r["error"] < r["constant"], r


def test_open_orders_are_scored(spark, odd):
    out = md.order_cancellation_model(spark, odd)
    n_open = out.count()
    assert n_open > 0
    assert out.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1) | F.col("p_cancel").isNull()).count() == 0


def test_duration_forecast_of_older_deliveries_holds_on_newer_ones(spark, sf001):
    train, test = md._split(md.delivery_features(load_sources(spark, sf001)), "order_time")
    j = test.withColumn("hour", F.col("hour").cast("int")).join(md.forecast_durations(train), ["restaurant_id", "hour"])
    mean = train.agg(F.avg("minutes")).first()[0]
    r = j.agg(F.avg((F.col("minutes") <= F.col("promise_minutes")).cast("double")).alias("kept"),
              F.avg(F.pow(F.col("minutes") - F.col("forecast_minutes"), 2)).alias("error"),
              F.avg(F.pow(F.col("minutes") - F.lit(mean), 2)).alias("constant")).first()
    assert 0.75 <= r["kept"] <= 0.97, r
    # these durations depend on neither restaurant nor hour, so nothing can do better than the mean
    assert r["error"] < 1.02 * r["constant"], r


def test_duration_forecast_learns_slow_restaurants_and_hours(spark):
    # made-up deliveries: restaurant 3 takes an hour more, and so does the evening
    took = F.when(F.col("id") % 4 == 3, 90).otherwise(30) + F.when(F.col("hour") >= 18, 60).otherwise(0) + F.col("id") % 7
    rows = spark.range(4000).withColumn("hour", (F.floor(F.col("id") / 4) % 24).cast("double")).select(
        (F.col("id") % 4).cast("string").alias("restaurant_id"), "hour", took.cast("double").alias("minutes"))
    found = {(r["restaurant_id"], r["hour"]): r["forecast_minutes"] for r in md.forecast_durations(rows).collect()}
    assert len(found) == 96
    assert found["0", 9] + 30 < found["3", 9] and found["0", 9] + 30 < found["0", 20]


def test_history_and_means_leave_the_row_itself_out(spark):
    # made-up rows: each key has one row, so nothing but the overall mean is left for it
    rows = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "key string, label double")
    train, other = md.mean_encode(rows, [rows], "key", "label", "mean")
    assert {r["mean"] for r in train.collect()} == {2.0}
    assert {r["key"]: r["mean"] for r in other.collect()} == {"a": 41 / 21, "b": 43 / 21}


def test_features_read_the_order_documents_once(spark, sf001):
    features = md.order_features(load_sources(spark, sf001))
    assert not [f for f in features.inputFiles() if "order_docs" in f]

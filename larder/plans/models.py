"""Learned models over orders and deliveries, trained and scored with Spark ML.

Each job builds its features with DataFrame expressions, splits by time (the newest part
of the history is held out, as new rows would be in production), fits a Spark ML pipeline
on the older part and scores the newer part or the still-open orders. Training is
distributed by Spark ML; no data is gathered on the driver beyond small summaries.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.timefmt import minutes_between, parse_ts
from larder.plans import model as m
from larder.plans.analytics import latest_deliveries
from larder.session import stored
from larder.sources.tables import Sources, load_sources

# Share of the history (by order time) used for training; the rest is scored.
TRAIN_SHARE = 0.8
SEED = 7


# Weight, in rows, of the overall mean when smoothing a per-key mean.
SMOOTHING_ROWS = 20


# Parts of the training rows; a row's means are taken over the other parts.
FOLDS = 5


def mean_encode(train: DataFrame, others: list[DataFrame], key: str, label: str, name: str) -> list[DataFrame]:
    """Add ``name`` = the smoothed mean of ``label`` per ``key`` in ``train`` to ``train`` and each of ``others``.

    Ids of couriers and restaurants are encoded by what they did in the training window
    instead of one-hot: one grouped aggregate (partial, so a hot key costs one row per
    task), joined back to each frame; unseen keys get the overall mean. A training row gets the
    mean over the other folds, so its own label is never among its features.
    """
    prior = train.agg(F.avg(label)).first()[0] or 0.0

    def smoothed(total, rows):
        return ((total + F.lit(prior * SMOOTHING_ROWS)) / (rows + F.lit(float(SMOOTHING_ROWS)))).alias(name)

    folded = train.withColumn("__fold", F.pmod(F.xxhash64(*train.columns), F.lit(FOLDS)))
    stats = folded.groupBy(key, "__fold").agg(F.sum(label).alias("__s"), F.count(F.lit(1)).alias("__n"))
    whole = stats.groupBy(key).agg(F.sum("__s").alias("__all"), F.sum("__n").alias("__rows"))
    apart = stats.join(whole, key).select(key, "__fold", smoothed(F.col("__all") - F.col("__s"), F.col("__rows") - F.col("__n")))
    encoded = whole.select(key, smoothed(F.col("__all"), F.col("__rows")))
    return [folded.join(apart, [key, "__fold"], "left").drop("__fold").fillna({name: prior}),
            *[f.join(encoded, key, "left").fillna({name: prior}) for f in others]]


def time_cut(df: DataFrame, ts: str, share: float = TRAIN_SHARE):
    """The instant splitting ``df`` into the older ``share`` and the newer rest."""
    return df.agg(F.percentile_approx(F.unix_micros(F.col(ts).cast("timestamp")), share, 10_000)).first()[0]


def _split(df: DataFrame, ts: str):
    cut = time_cut(df, ts)
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    return df.where(micros <= cut), df.where(micros > cut)


# --------------------------------------------------------------------------- delivery rating

def delivery_features(src: Sources) -> DataFrame:
    """One row per delivery of a CLOSED order with a valid rating: courier, restaurant,
    hour of the order, minutes to deliver, order value and the rating."""
    states = m.order_states(src.order_docs).where(F.col("final_status") == m.CLOSED).select(
        F.col("order_key").alias("order_id"), "restaurant_id", parse_ts("date_text").alias("order_time"),
        m.order_sum(F.col("order_items")).cast("double").alias("order_value"))
    d = latest_deliveries(src.delivery_feed).where(F.col("rate").between(1, 5)).join(states, "order_id", "inner")
    d = d.withColumn("delivery_time", parse_ts("delivery_ts")).where(F.col("delivery_time").isNotNull())
    return d.select("delivery_id", "courier_id", "restaurant_id", "order_time",
                    F.hour("order_time").cast("double").alias("hour"),
                    minutes_between(F.col("order_time"), F.col("delivery_time")).alias("minutes"),
                    F.log1p("order_value").alias("log_value"), F.col("rate").cast("double").alias("rate"))


def rating_pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=["courier_rate", "restaurant_rate", "hour", "minutes", "log_value"],
                               outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="rate", predictionCol="raw_prediction",
                                   numTrees=40, maxDepth=6, seed=SEED)
    return Pipeline(stages=[assemble, forest])


def fit_rating_model(features: DataFrame):
    train, test = _split(features, "order_time")
    train, test = mean_encode(train, [test], "courier_id", "rate", "courier_rate")
    train, test = mean_encode(train, [test], "restaurant_id", "rate", "restaurant_rate")
    fitted = rating_pipeline().fit(train)
    scored = fitted.transform(test).withColumn("predicted_rate", F.least(F.lit(5.0), F.greatest(F.lit(1.0), "raw_prediction")))
    return fitted, train, scored


def delivery_rating_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted customer rating of the newest deliveries, from a model fit on older ones."""
    _, _, scored = fit_rating_model(delivery_features(load_sources(spark, base_dir)))
    return scored.select("delivery_id", "courier_id", "restaurant_id", "rate", "predicted_rate")


# --------------------------------------------------------------------------- cancellation

def order_features(src: Sources) -> DataFrame:
    """One row per order state: restaurant, hour, basket size and value, how many orders of the
    user had ended, and how many in cancellation, before the day of this one, and the label
    (CANCELLED) for finished orders.

    The history is summed by user and day first, so the running totals of a user with a huge
    share of orders pass over one row a day. The orders' own columns are stored first, so their
    documents are read and shuffled once.
    """
    finished = F.col("final_status").isin(*m.FINISHED)
    cancelled = (F.col("final_status") == "CANCELLED").cast("int")
    s = stored(m.order_states(src.order_docs).select(
        "order_key", "user_id", "restaurant_id", "final_status", parse_ts("date_text").alias("order_time"), F.to_date("update_ts").alias("ended"),
        F.size(F.coalesce("order_items", F.array())).cast("double").alias("items"),
        F.log1p(m.order_sum(F.col("order_items")).cast("double")).alias("log_value")).withColumn("day", F.to_date("order_time")), "order-columns")
    ends = s.where(finished).select("user_id", F.col("ended").alias("day"), F.lit(1).alias("done"), cancelled.alias("cancel"))
    days = ends.unionByName(s.select("user_id", "day", F.lit(0).alias("done"), F.lit(0).alias("cancel"))).where("user_id is not null and day is not null")
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = days.groupBy("user_id", "day").agg(F.sum("done").alias("done"), F.sum("cancel").alias("cancel")).select(
        "user_id", "day", F.sum("done").over(before).cast("double").alias("user_orders"), F.sum("cancel").over(before).cast("double").alias("user_cancels"))
    return s.join(history, ["user_id", "day"], "left").fillna(0.0, ["user_orders", "user_cancels"]).select(
        "order_key", "user_id", "restaurant_id", "final_status", "order_time",
        F.hour("order_time").cast("double").alias("hour"), "items", "log_value", "user_orders", "user_cancels",
        cancelled.cast("double").alias("label"))


def cancellation_pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=["restaurant_cancel_rate", "hour", "items", "log_value", "user_orders",
                                          "user_cancels"], outputCol="features")
    return Pipeline(stages=[assemble, LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                                         regParam=0.01)])


def fit_cancellation_model(train: DataFrame, score: DataFrame):
    """Fit on finished orders ``train``; return the model and ``score`` with probabilities."""
    train, score = mean_encode(train, [score], "restaurant_id", "label", "restaurant_cancel_rate")
    fitted = cancellation_pipeline().fit(train)
    return fitted, fitted.transform(score).withColumn("p_cancel", vector_to_array("probability")[1])


def order_cancellation_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each still-open order ends CANCELLED, from a model fit on finished orders.

    The features are stored, as the means and the fit read them many times."""
    f = stored(order_features(load_sources(spark, base_dir)), "order-features")
    _, scored = fit_cancellation_model(f.where(F.col("final_status").isin(*m.FINISHED)),
                                       f.where(F.col("final_status") == "OPEN"))
    return scored.select(F.col("order_key").alias("order_id"), "user_id", "restaurant_id", "p_cancel")


# --------------------------------------------------------------------------- delivery duration

def duration_pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=["restaurant_minutes", "hour"], outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="minutes", predictionCol="forecast_minutes",
                                   numTrees=40, maxDepth=4, minInstancesPerNode=100, seed=SEED)
    return Pipeline(stages=[assemble, forest])


def forecast_durations(history: DataFrame) -> DataFrame:
    """Forecast and promised minutes for each restaurant and hour in ``history``."""
    grid = history.groupBy("restaurant_id", "hour").agg(
        F.count(F.lit(1)).alias("history"),
        F.percentile_approx("minutes", 0.9, 10_000).alias("promise_minutes"))
    train, grid = mean_encode(history, [grid], "restaurant_id", "minutes", "restaurant_minutes")
    return duration_pipeline().fit(train).transform(grid).select(
        "restaurant_id", F.col("hour").cast("int").alias("hour"), "history", "forecast_minutes", "promise_minutes")


def delivery_duration_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast minutes from order to doorstep per restaurant and hour of day, for promised
    delivery times: the model's expected minutes, and the 90th percentile of the history
    as a promise that is kept nine times in ten. It learns from the whole history, so every
    restaurant and hour that has a delivery gets a forecast."""
    return forecast_durations(delivery_features(load_sources(spark, base_dir)))

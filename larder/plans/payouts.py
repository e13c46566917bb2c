"""What couriers were paid for each month on its payday, against what the ledger says today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.money import to_money
from larder.functions.timefmt import parse_ts
from larder.operators.latest import latest_by_key
from larder.plans import model as m
from larder.sources.tables import Sources, load_sources

#: Day of the following month on which a month is paid.
PAYDAY = 10
GROUP = ["order_key", "month", "known"]


def _known_before(month: Column) -> Column:
    """The two views of a month: what was known on its payday, and everything (no bound)."""
    payday = F.add_months(month, 1).cast("timestamp_ntz") + F.expr(f"interval {PAYDAY - 1} days")
    return F.explode(F.array(F.struct(F.lit("paid").alias("known"), payday.alias("bound")),
                             F.struct(F.lit("current").alias("known"), F.lit(None).cast("timestamp_ntz").alias("bound"))))


def _in_time(time: str) -> Column:
    return F.col("bound").isNull() | (F.col(time) < F.col("bound"))


def _first_seen(docs: DataFrame, time: Column, name: str) -> DataFrame:
    return docs.groupBy(F.col("_id").alias(f"{name}_id")).agg(F.min(time).alias(f"{name}_since"))


def facts_as_known(src: Sources) -> DataFrame:
    """Delivered CLOSED orders as known on their month's payday and as known now.

    Each month has its own bound on the source rows, so all months are derived side by side:
    an order's versions and deliveries are compared with the bounds of its own month only.
    """
    versions = m.order_versions(src.order_docs).withColumn("order_ts", m.to_second(parse_ts("date_text")))
    months = versions.where("order_ts is not null").select("order_key", F.trunc("order_ts", "month").alias("month")).distinct()
    months = months.select("order_key", "month", _known_before(F.col("month")).alias("view")).select("order_key", "month", "view.*")
    states = latest_by_key(versions.join(months, "order_key").where(_in_time("update_ts")), GROUP, ["update_ts"])
    closed = (states.where((F.col("final_status") == m.CLOSED) & (F.trunc("order_ts", "month") == F.col("month")))
              .join(_first_seen(src.user_docs, parse_ts("update_ts"), "user"), "user_id").where(_in_time("user_since"))
              .join(_first_seen(src.restaurant_docs, parse_ts("update_ts"), "restaurant"), "restaurant_id").where(_in_time("restaurant_since"))
              .select(*GROUP, "order_ts", to_money(m.order_sum(F.col("order_items"))).alias("order_sum")))
    records = (m.delivery_records(src.delivery_feed).where("is_valid").withColumnRenamed("order_id", "order_key").join(months, "order_key")
               .where(_in_time("pulled_at")).join(_first_seen(src.courier_feed, F.col("pulled_at"), "courier"), "courier_id").where(_in_time("courier_since")))
    delivered = latest_by_key(records, GROUP, ["delivery_ts_parsed", "delivery_id", "pulled_at"]).select(
        *GROUP, "courier_id", "rate", F.coalesce("tip_sum", F.lit(0).cast("decimal(14,2)")).alias("tip_sum"))
    return closed.join(delivered, GROUP)


def courier_payout_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """What later corrections and late records still owe or reclaim, per courier and paid month.

    A month is paid on the 10th of the next one, from the rows known until then. One late
    rating can change the tier and so the payout of the whole month.
    """
    src = load_sources(spark, base_dir)
    facts = facts_as_known(src)
    ledger = m.courier_ledger(facts, m.dm_couriers(src.courier_feed), by=("known",))

    def reward(known: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("known") == known, F.col("courier_reward_sum"))), F.lit(0)).cast("decimal(14,2)")

    sums = ledger.groupBy("courier_id", "courier_name", "settlement_year", "settlement_month").agg(
        reward("paid").alias("paid_sum"), reward("current").alias("current_sum"))
    return sums.where("paid_sum != current_sum").withColumn(
        "correction_sum", (F.col("current_sum") - F.col("paid_sum")).cast("decimal(14,2)"))

"""Where source records and closed orders end up: nothing is left out of a payout or a load without a stated reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.money import to_money
from larder.functions.timefmt import parse_ts
from larder.operators.latest import latest_by_key
from larder.plans import model as m
from larder.plans.sql_common import COURIERS_CTE, DELIVERIES_CTE, LOADED_CTE, ORDER_SUM_EXPR, PRODUCT_SALES_CTE, TS_REGEX
from larder.sources.tables import Sources, load_sources


def _known(docs: DataFrame, key: str, flag: str) -> DataFrame:
    """Each id of ``docs`` once, with a column ``flag`` that is null after a left join where the id is missing."""
    return docs.select(F.col("_id").alias(key)).distinct().withColumn(flag, F.lit(True))


def unpaid_orders(src: Sources) -> DataFrame:
    """CLOSED orders that a payout leaves out, one row per order and payout with the first reason that applies.

    Products and deliveries are summed to one row per order before they meet the orders, so an
    order stays one row however often its events and records repeat.
    """
    closed = m.order_states(src.order_docs).where(F.col("final_status") == m.CLOSED)
    events = m.latest_bonus_events(src.bonus_outbox)
    named = m.bonus_lines(events).select(F.col("order_id").alias("order_key"), "product_id").distinct().withColumn("named", F.lit(True))
    priced = (m.order_lines(closed, src.restaurant_docs).select("order_key", "product_id").distinct()
              .join(named, ["order_key", "product_id"], "left")
              .groupBy("order_key").agg(F.lit(True).alias("has_item"), F.max("named").alias("has_match")))
    delivered = (m.delivery_records(src.delivery_feed).join(_known(src.courier_feed, "courier_id", "courier_known"), "courier_id", "left")
                 .groupBy(F.col("order_id").alias("order_key"))
                 .agg(F.lit(True).alias("has_delivery"), F.max(F.when(F.col("is_valid"), True)).alias("has_valid"),
                      F.max(F.when(F.col("is_valid"), F.col("courier_known"))).alias("has_courier")))
    orders = (closed.select("order_key", "user_id", "restaurant_id", to_money(m.order_sum(F.col("order_items"))).alias("order_sum"))
              .join(priced, "order_key", "left").join(delivered, "order_key", "left")
              .join(events.select(F.col("order_id").alias("order_key"), F.lit(True).alias("has_event")), "order_key", "left")
              .join(_known(src.user_docs, "user_id", "user_known"), "user_id", "left")
              .join(_known(src.restaurant_docs, "restaurant_id", "restaurant_known"), "restaurant_id", "left"))

    def first_missing(payout: str, **needs: str) -> Column:
        reason = F.coalesce(*(F.when(F.col(flag).isNull(), name) for name, flag in needs.items()))
        return F.struct(F.lit(payout).alias("payout"), reason.alias("reason"))

    both = {"user_unknown": "user_known", "restaurant_unknown": "restaurant_known"}
    reasons = F.array(
        first_missing("restaurant", **both, no_priced_item="has_item", no_bonus_event="has_event", no_matching_line="has_match"),
        first_missing("courier", **both, no_delivery="has_delivery", delivery_invalid="has_valid", courier_unknown="has_courier"))
    return (orders.select("order_key", "restaurant_id", "order_sum", F.explode(reasons).alias("r")).where("r.reason is not null")
            .select(F.col("order_key").alias("order_id"), "r.payout", "r.reason", "restaurant_id", "order_sum"))


def unpaid_closed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CLOSED order missing from the restaurant settlement or the courier ledger, and why nobody is paid for it."""
    return unpaid_orders(load_sources(spark, base_dir))


def _versions(docs: DataFrame, time: Column, last: str) -> DataFrame:
    """Counts of a change log's repeated rows, of versions with a later one, and (as ``last``) of its ids."""
    per_id = (docs.groupBy("_id", time.alias("_at")).agg(F.count(F.lit(1)).alias("rows"))
              .groupBy("_id").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("versions")))
    sums = per_id.agg(F.sum(F.col("rows") - F.col("versions")).alias("repeated"), F.sum(F.col("versions") - 1).alias("outdated"),
                      F.count(F.lit(1)).alias(last))
    return sums.unpivot([], ["repeated", "outdated", last], "outcome", "records")


def _outcomes(rows: DataFrame, outcome: Column) -> DataFrame:
    return rows.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


def record_outcomes(src: Sources) -> DataFrame:
    """Number of source rows by what a full load does with them; each row has exactly one outcome.

    ``repeated``: all but one of equal versions; ``outdated``: a later version or record took its
    place; ``unfinished``: an open order; ``held``: waits for a missing parent; ``rejected``: not
    valid; ``ignored``: of no use to the load; ``unmatched``: a bonus event without a sale.
    """
    states = m.order_states(src.order_docs)
    loaded = m.loaded_orders(states, src.user_docs, src.restaurant_docs)
    in_dimension = loaded.select("order_key", F.lit(True).alias("order_loaded"))
    order_versions = _versions(src.order_docs, parse_ts("update_ts"), "latest").where("outcome != 'latest'")
    orders = _outcomes(states.join(in_dimension, "order_key", "left"),
                       F.when(F.col("order_loaded"), "loaded").when(F.col("final_status").isin(*m.FINISHED), "held").otherwise("unfinished"))

    records = m.delivery_records(src.delivery_feed)
    one = latest_by_key(records, ["delivery_id"], ["is_valid", "delivery_ts_parsed", "pulled_at"]).withColumnRenamed("order_id", "order_key")
    serving = m.order_deliveries(src.delivery_feed, src.courier_feed).select("order_key", "delivery_id", F.lit(True).alias("serves"))
    kept = (one.join(in_dimension, "order_key", "left").join(serving, ["order_key", "delivery_id"], "left")
            .join(_known(src.courier_feed, "courier_id", "courier_known"), "courier_id", "left"))
    deliveries = _outcomes(kept, F.when(~F.col("is_valid"), "rejected").when(F.col("order_loaded").isNull() | F.col("courier_known").isNull(), "held")
                           .when(F.col("serves"), "loaded").otherwise("outdated"))
    copies = records.groupBy("delivery_id").agg((F.count(F.lit(1)) - 1).alias("more")).agg(F.lit("repeated").alias("outcome"), F.sum("more").alias("records"))

    sold = (m.product_sales_with_orders(loaded, src.restaurant_docs, src.bonus_outbox)
            .select(F.col("order_key").alias("order_id"), F.lit(True).alias("sold")).distinct())
    latest = m.latest_bonus_events(src.bonus_outbox).select("id", F.lit(True).alias("latest"))
    transactions = m.bonus_transactions(src.bonus_outbox).join(latest, "id", "left").join(sold, "order_id", "left")
    events = _outcomes(transactions, F.when(F.col("malformed"), "rejected").when(F.col("latest").isNull() & F.col("order_id").isNotNull(), "outdated")
                       .when(F.col("sold"), "loaded").otherwise("unmatched"))
    others = _outcomes(src.bonus_outbox.where("not event_type <=> 'bonus_transaction'"), F.lit("ignored"))

    restaurants = _versions(src.restaurant_docs, parse_ts("update_ts"), "loaded").withColumn(
        "outcome", F.when(F.col("outcome") == "outdated", "loaded").otherwise(F.col("outcome")))  # every version is kept
    parts = [("order_docs", order_versions), ("order_docs", orders), ("delivery_feed", copies), ("delivery_feed", deliveries),
             ("bonus_outbox", events), ("bonus_outbox", others), ("restaurant_docs", restaurants),
             ("user_docs", _versions(src.user_docs, parse_ts("update_ts"), "loaded")),
             ("courier_feed", _versions(src.courier_feed, F.col("pulled_at"), "loaded")),
             ("bonus_users", _outcomes(src.bonus_users, F.lit("loaded"))), ("bonus_ranks", _outcomes(src.bonus_ranks, F.lit("loaded")))]
    named = [part.select(F.lit(table).alias("source_table"), "outcome", "records") for table, part in parts]
    return reduce(DataFrame.unionByName, named).groupBy("source_table", "outcome").agg(F.sum("records").alias("records")).where("records > 0")


def source_record_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source record accounted for after a full load: loaded, repeated, outdated, rejected or held."""
    return record_outcomes(load_sources(spark, base_dir))


# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

_VALID_DELIVERY = f"rate BETWEEN 1 AND 5 AND regexp_full_match(delivery_ts, '{TS_REGEX}') AND TRY_CAST(delivery_ts AS TIMESTAMP) IS NOT NULL"

UNPAID_CLOSED_ORDERS_SQL = "WITH " + LOADED_CTE + "," + PRODUCT_SALES_CTE + """,
c AS (SELECT *, """ + ORDER_SUM_EXPR + """ AS order_sum,
      user_id IS NULL OR user_id NOT IN (SELECT _id FROM user_docs) AS no_user,
      restaurant_id IS NULL OR restaurant_id NOT IN (SELECT _id FROM restaurant_docs) AS no_restaurant
      FROM order_states WHERE final_status = 'CLOSED'),
items AS (
  SELECT order_key, i.id AS product_id FROM (SELECT order_key, restaurant_id, unnest(order_items) AS i FROM c) x
  WHERE i.price IS NOT NULL AND i.quantity IS NOT NULL
    AND EXISTS (SELECT 1 FROM menu_products mp WHERE mp.restaurant_id = x.restaurant_id AND mp.product_id = i.id)
),
reasons AS (
  SELECT order_key AS order_id, 'restaurant' AS payout, restaurant_id, order_sum,
         CASE WHEN no_user THEN 'user_unknown' WHEN no_restaurant THEN 'restaurant_unknown'
              WHEN order_key NOT IN (SELECT order_key FROM items) THEN 'no_priced_item'
              WHEN order_key NOT IN (SELECT order_id FROM bonus_events) THEN 'no_bonus_event'
              WHEN order_key NOT IN (SELECT i.order_key FROM items i JOIN bonus_lines b ON b.order_id = i.order_key AND b.product_id = i.product_id)
              THEN 'no_matching_line' END AS reason FROM c
  UNION ALL
  SELECT order_key, 'courier', restaurant_id, order_sum,
         CASE WHEN no_user THEN 'user_unknown' WHEN no_restaurant THEN 'restaurant_unknown'
              WHEN order_key NOT IN (SELECT order_id FROM delivery_feed WHERE order_id IS NOT NULL) THEN 'no_delivery'
              WHEN order_key NOT IN (SELECT order_id FROM delivery_feed WHERE order_id IS NOT NULL AND """ + _VALID_DELIVERY + """) THEN 'delivery_invalid'
              WHEN order_key NOT IN (SELECT order_id FROM delivery_feed WHERE order_id IS NOT NULL AND """ + _VALID_DELIVERY + """
                                     AND courier_id IN (SELECT _id FROM courier_feed)) THEN 'courier_unknown' END FROM c
)
SELECT order_id, payout, reason, restaurant_id, order_sum FROM reasons WHERE reason IS NOT NULL
"""

SOURCE_RECORD_AUDIT_SQL = "WITH " + LOADED_CTE + "," + COURIERS_CTE + "," + DELIVERIES_CTE + "," + PRODUCT_SALES_CTE + """,
o AS (SELECT _id, final_status, row_number() OVER (PARTITION BY _id, update_ts) AS copy,
             dense_rank() OVER (PARTITION BY _id ORDER BY CAST(update_ts AS TIMESTAMP) DESC) AS age FROM order_docs),
u AS (SELECT row_number() OVER (PARTITION BY _id, update_ts) AS copy,
             dense_rank() OVER (PARTITION BY _id ORDER BY CAST(update_ts AS TIMESTAMP) DESC) AS age FROM user_docs),
k AS (SELECT row_number() OVER (PARTITION BY _id, pulled_at) AS copy,
             dense_rank() OVER (PARTITION BY _id ORDER BY pulled_at DESC) AS age FROM courier_feed),
d AS (SELECT *, coalesce(""" + _VALID_DELIVERY + """, false) AS valid,
             row_number() OVER (PARTITION BY delivery_id ORDER BY coalesce(""" + _VALID_DELIVERY + """, false) DESC,
                                TRY_CAST(delivery_ts AS TIMESTAMP) DESC NULLS LAST, pulled_at DESC) AS copy FROM delivery_feed),
e AS (SELECT id, event_type, json_valid(event_value) AS valid,
             CASE WHEN json_valid(event_value) THEN json_extract_string(event_value, '$.order_id') END AS order_id FROM bonus_outbox),
outcomes AS (
  SELECT 'order_docs' AS source_table, CASE WHEN copy > 1 THEN 'repeated' WHEN age > 1 THEN 'outdated'
         WHEN final_status NOT IN ('CLOSED', 'CANCELLED') THEN 'unfinished'
         WHEN _id NOT IN (SELECT order_key FROM loaded) THEN 'held' ELSE 'loaded' END AS outcome FROM o
  UNION ALL SELECT 'user_docs', CASE WHEN copy > 1 THEN 'repeated' WHEN age > 1 THEN 'outdated' ELSE 'loaded' END FROM u
  UNION ALL SELECT 'courier_feed', CASE WHEN copy > 1 THEN 'repeated' WHEN age > 1 THEN 'outdated' ELSE 'loaded' END FROM k
  UNION ALL SELECT 'restaurant_docs', CASE WHEN row_number() OVER (PARTITION BY _id, update_ts) > 1 THEN 'repeated' ELSE 'loaded' END FROM restaurant_docs
  UNION ALL SELECT 'delivery_feed', CASE WHEN copy > 1 THEN 'repeated' WHEN NOT valid THEN 'rejected'
         WHEN order_id IS NULL OR order_id NOT IN (SELECT order_key FROM loaded) OR courier_id NOT IN (SELECT courier_id FROM dm_couriers) THEN 'held'
         WHEN delivery_id NOT IN (SELECT delivery_id FROM dm_deliveries) THEN 'outdated' ELSE 'loaded' END FROM d
  UNION ALL SELECT 'bonus_outbox', CASE WHEN event_type <> 'bonus_transaction' THEN 'ignored' WHEN NOT valid THEN 'rejected'
         WHEN id NOT IN (SELECT id FROM bonus_events) AND order_id IS NOT NULL THEN 'outdated'
         WHEN order_id IN (SELECT order_key FROM fct_product_sales) THEN 'loaded' ELSE 'unmatched' END FROM e
  UNION ALL SELECT 'bonus_users', 'loaded' FROM bonus_users
  UNION ALL SELECT 'bonus_ranks', 'loaded' FROM bonus_ranks
)
SELECT source_table, outcome, CAST(count(*) AS BIGINT) AS records FROM outcomes GROUP BY ALL
"""

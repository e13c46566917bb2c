"""Loyalty (bonus) jobs over the outbox event log.

The outbox mixes three payload shapes under ``event_type``; each job parses only its own
type, once, with the typed schemas of :mod:`larder.functions.payloads`. Payloads that are
not JSON are set aside in a quarantine frame instead of failing the job or vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.payloads import as_bigint, is_malformed, parse_payload
from larder.operators.latest import latest_by_key
from larder.plans import model as m
from larder.sources.tables import load_sources


def transaction_quarantine(bonus_outbox: DataFrame) -> DataFrame:
    """``bonus_transaction`` rows whose payload is not valid JSON, kept verbatim."""
    t = m.bonus_transactions(bonus_outbox).where("malformed").select("id")
    return bonus_outbox.join(t, "id", "left_semi").withColumn("reason", F.lit("malformed_json"))


def transaction_lines(bonus_outbox: DataFrame) -> DataFrame:
    """One row per product payment line of every valid ``bonus_transaction`` event;
    replayed events keep their own event id."""
    valid = m.bonus_transactions(bonus_outbox).where(~F.col("malformed"))
    return m.bonus_lines(valid)


def bonus_transaction_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bonus transaction events parsed into one row per paid product line."""
    return transaction_lines(load_sources(spark, base_dir).bonus_outbox)


def bonus_account_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loyalty account: orders, bonuses paid and granted, and the net, counting each
    order's latest event once; linked to the order-system user when known."""
    src = load_sources(spark, base_dir)
    events = m.latest_bonus_events(src.bonus_outbox).where(F.col("user_id").isNotNull())
    lines = m.bonus_lines(events)
    per_order = lines.groupBy("user_id", "order_id").agg(
        F.sum("bonus_payment").alias("paid"), F.sum("bonus_grant").alias("granted"))
    orders = events.select("user_id", "order_id").join(per_order, ["user_id", "order_id"], "left")
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(18,2)").alias("paid"),
        F.coalesce(F.sum("granted"), F.lit(0)).cast("decimal(18,2)").alias("granted"))
    accounts = src.bonus_users.select(F.col("id").alias("user_id"), "order_user_id")
    return (per_user.join(accounts, "user_id", "left")
            .select("user_id", "order_user_id", "orders", "paid", "granted",
                    (F.col("granted") - F.col("paid")).cast("decimal(18,2)").alias("net")))


def _typed_events(bonus_outbox: DataFrame, event_type: str) -> DataFrame:
    p = parse_payload("event_value", event_type)
    return (bonus_outbox.where(F.col("event_type") == event_type)
            .select("id", "event_ts", p.alias("p"))
            .where(~is_malformed(F.col("p")))
            .withColumn("user_id", as_bigint(F.col("p.user_id")))
            .where(F.col("user_id").isNotNull()))


def latest_user_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's most recent balance from ``user_balance`` events."""
    e = _typed_events(load_sources(spark, base_dir).bonus_outbox, "user_balance")
    last = latest_by_key(e, ["user_id"], ["event_ts", "id"])
    return last.select("user_id", F.col("p.balance").alias("balance"), F.col("event_ts").alias("as_of"))


def latest_user_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's current rank from ``user_rank`` events, checked against the rank table."""
    src = load_sources(spark, base_dir)
    e = _typed_events(src.bonus_outbox, "user_rank")
    last = latest_by_key(e, ["user_id"], ["event_ts", "id"]).select(
        "user_id", as_bigint(F.col("p.rank_id")).cast("int").alias("rank_id"),
        F.col("p.rank_name").alias("rank_name"), F.col("event_ts").alias("as_of"))
    ranks = src.bonus_ranks.select(F.col("id").alias("rank_id")).distinct().withColumn("known", F.lit(True))
    return (last.join(ranks, "rank_id", "left")
            .select("user_id", "rank_id", "rank_name", "as_of",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known_rank")))


# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

BONUS_TRANSACTION_LINES_SQL = """
WITH e AS (SELECT id, event_value FROM bonus_outbox WHERE event_type = 'bonus_transaction' AND json_valid(event_value)),
l AS (SELECT id, event_value, unnest(json_extract(event_value, '$.product_payments[*]')) AS p FROM e)
SELECT id AS event_id, TRY_CAST(trim(json_extract_string(event_value, '$.user_id')) AS BIGINT) AS user_id,
       json_extract_string(event_value, '$.order_id') AS order_id,
       json_extract_string(p, '$.product_id') AS product_id,
       CAST(json_extract_string(p, '$.price') AS DECIMAL(14,2)) AS price,
       CAST(TRY_CAST(trim(json_extract_string(p, '$.quantity')) AS BIGINT) AS INTEGER) AS quantity,
       CAST(json_extract_string(p, '$.product_cost') AS DECIMAL(14,2)) AS product_cost,
       CAST(json_extract_string(p, '$.bonus_payment') AS DECIMAL(14,2)) AS bonus_payment,
       CAST(json_extract_string(p, '$.bonus_grant') AS DECIMAL(14,2)) AS bonus_grant
FROM l
"""

BONUS_ACCOUNT_SUMMARY_SQL = """
WITH e AS (
  SELECT id, event_ts, event_value, json_extract_string(event_value, '$.order_id') AS order_id,
         TRY_CAST(trim(json_extract_string(event_value, '$.user_id')) AS BIGINT) AS user_id
  FROM bonus_outbox WHERE event_type = 'bonus_transaction' AND json_valid(event_value)
    AND json_extract_string(event_value, '$.order_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(event_value, '$.order_id') ORDER BY event_ts DESC, id DESC) = 1
),
l AS (SELECT user_id, order_id, unnest(json_extract(event_value, '$.product_payments[*]')) AS p FROM e),
s AS (SELECT user_id, sum(CAST(json_extract_string(p, '$.bonus_payment') AS DECIMAL(14,2))) AS paid,
             sum(CAST(json_extract_string(p, '$.bonus_grant') AS DECIMAL(14,2))) AS granted
      FROM l GROUP BY user_id),
o AS (SELECT user_id, count(DISTINCT order_id) AS orders FROM e WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT o.user_id, u.order_user_id, CAST(o.orders AS BIGINT) AS orders,
       CAST(coalesce(s.paid, 0) AS DECIMAL(18,2)) AS paid, CAST(coalesce(s.granted, 0) AS DECIMAL(18,2)) AS granted,
       CAST(coalesce(s.granted, 0) - coalesce(s.paid, 0) AS DECIMAL(18,2)) AS net
FROM o LEFT JOIN s USING (user_id) LEFT JOIN bonus_users u ON u.id = o.user_id
"""

LATEST_USER_BALANCE_SQL = """
WITH e AS (
  SELECT id, event_ts, TRY_CAST(trim(json_extract_string(event_value, '$.user_id')) AS BIGINT) AS user_id,
         CAST(json_extract_string(event_value, '$.balance') AS DECIMAL(14,2)) AS balance
  FROM bonus_outbox WHERE event_type = 'user_balance' AND json_valid(event_value)
)
SELECT user_id, balance, event_ts AS as_of FROM e WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, id DESC) = 1
"""

LATEST_USER_RANK_SQL = """
WITH e AS (
  SELECT id, event_ts, TRY_CAST(trim(json_extract_string(event_value, '$.user_id')) AS BIGINT) AS user_id,
         CAST(TRY_CAST(trim(json_extract_string(event_value, '$.rank_id')) AS BIGINT) AS INTEGER) AS rank_id,
         json_extract_string(event_value, '$.rank_name') AS rank_name
  FROM bonus_outbox WHERE event_type = 'user_rank' AND json_valid(event_value)
),
l AS (SELECT * FROM e WHERE user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, id DESC) = 1)
SELECT user_id, rank_id, rank_name, event_ts AS as_of, rank_id IN (SELECT id FROM bonus_ranks) AS known_rank FROM l
"""

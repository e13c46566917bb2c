"""Data-quality checks agree with their equivalent SQL, on clean and on odd rows."""

import os

import pytest

from larder.plans import checks as c
from tests.compare import assert_same_rows

CASES = [
    (c.check_row_constraints, c.CHECK_ROW_CONSTRAINTS_SQL),
    (c.check_unique_keys, c.CHECK_UNIQUE_KEYS_SQL),
    (c.check_foreign_keys, c.CHECK_FOREIGN_KEYS_SQL),
    (c.check_duplicate_content, c.CHECK_DUPLICATE_CONTENT_SQL),
    (c.bonus_settlement_gaps, c.BONUS_SETTLEMENT_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, base), base, sql)


def test_reconcile_detects_a_difference(spark):
    a = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k int, v string")
    e = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "k int, v string")
    r = c.reconcile(a, e, "t").collect()[0]
    assert not r["test_result"] and r["unmatched_rows"] == 2
    same = c.reconcile(a, a, "t").collect()[0]
    assert same["test_result"] and same["unmatched_rows"] == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bonus_gaps_account_for_the_sales_fact(spark, scale):
    """Outbox bonuses of every CLOSED order = what the sales fact carries + the reported gap."""
    from pyspark.sql import functions as F

    from larder.plans import dds
    from larder.plans import model as m
    from larder.sources.tables import load_sources

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    src = load_sources(spark, base)
    closed = (m.loaded_orders(m.order_states(src.order_docs), src.user_docs, src.restaurant_docs)
              .where(F.col("final_status") == m.CLOSED).select("order_key"))
    outbox = (m.bonus_lines(m.latest_bonus_events(src.bonus_outbox))
              .groupBy(F.col("order_id").alias("order_key"), "product_id")
              .agg(F.sum("bonus_payment").cast("decimal(14,2)").alias("p"))
              .groupBy("order_key").agg(F.coalesce(F.sum("p"), F.lit(0)).alias("outbox"))
              .join(closed, "order_key"))
    fact = (dds.product_sales_fact(spark, base).groupBy("order_key")
            .agg(F.coalesce(F.sum("bonus_payment"), F.lit(0)).alias("fact")))
    gaps = c.bonus_settlement_gaps(spark, base).select("order_key", "unsettled_bonus_payment")
    rows = (outbox.join(fact, "order_key", "left").join(gaps, "order_key", "left")
            .select((F.col("outbox") - F.coalesce("fact", F.lit(0))
                     - F.coalesce("unsettled_bonus_payment", F.lit(0))).alias("d")).collect())
    assert rows and all(r["d"] == 0 for r in rows)

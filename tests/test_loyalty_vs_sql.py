"""Loyalty jobs agree with their equivalent SQL; malformed payloads are set aside."""

import os

import pytest

from larder.plans import loyalty as lo
from larder.sources.tables import load_sources
from tests.compare import assert_same_rows

CASES = [
    (lo.bonus_transaction_lines, lo.BONUS_TRANSACTION_LINES_SQL),
    (lo.bonus_account_summary, lo.BONUS_ACCOUNT_SUMMARY_SQL),
    (lo.latest_user_balance, lo.LATEST_USER_BALANCE_SQL),
    (lo.latest_user_rank, lo.LATEST_USER_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loyalty_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, base), base, sql)


def test_quoted_and_bare_numbers_and_truncated_payloads(spark):
    # Made-up outbox rows: one quoted id, one bare id, one payload cut off mid-way.
    rows = [
        (1, "bonus_transaction", '{"user_id": "7", "order_id": "o1", "product_payments": '
                                 '[{"product_id": "p1", "price": 100.10, "quantity": "2", "product_cost": 200.20, '
                                 '"bonus_payment": 0.00, "bonus_grant": 10.01}]}'),
        (2, "bonus_transaction", '{"user_id": 8, "order_id": "o2", "product_payments": []}'),
        (3, "bonus_transaction", '{"user_id": 9, "order_id": "o3", "product_payme'),
    ]
    df = spark.createDataFrame(rows, "id bigint, event_type string, event_value string").selectExpr(
        "id", "timestamp_ntz'2022-01-01 00:00:00' AS event_ts", "event_type", "event_value")
    lines = lo.transaction_lines(df).collect()
    assert len(lines) == 1
    assert lines[0]["user_id"] == 7 and lines[0]["quantity"] == 2 and str(lines[0]["price"]) == "100.10"
    bad = lo.transaction_quarantine(df).collect()
    assert [r["id"] for r in bad] == [3]


def test_sources_load(spark, sf001):
    src = load_sources(spark, sf001)
    assert src.order_docs.count() > 0

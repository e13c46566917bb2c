"""Generic operators and business rules on small hand-built rows, including odd ones."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from larder.operators.paging import with_global_position
from larder.operators.scd2 import scd2_merge
from larder.plans import model as m

D = Decimal


def ts(s):
    return datetime.fromisoformat(s)


# ----------------------------------------------------------------------------- courier ledger rules

LEDGER_CASES = [
    # name, order sums, ratings, tips, rate_avg, fee, month payout, month reward, per-order payout, per-order reward
    ("below 4", ["1000", "3000"], [3, 4], ["100", "0"], "3.50", "1000.00", "200.00", "295.00", "250.00", "345.00"),
    ("exactly 4", ["1000"], [4], ["0"], "4.00", "250.00", "150.00", "150.00", "150.00", "150.00"),
    ("exactly 4.5", ["5000", "5000"], [4, 5], ["10", "0"], "4.50", "2500.00", "800.00", "809.50", "800.00", "809.50"),
    ("exactly 4.9", ["500"] * 10, [5] * 9 + [4], ["0"] * 10, "4.90", "1250.00", "500.00", "500.00", "2000.00",
     "2000.00"),
    ("rounds to 4.9 only", ["100"] * 48, [5] * 43 + [4] * 5, ["0"] * 48, "4.90", "1200.00", "384.00", "384.00",
     "8400.00", "8400.00"),
    ("round once", ["2000.08"], [3], ["0.12"], "3.00", "500.02", "100.00", "100.12", "100.00", "100.12"),
]


@pytest.mark.parametrize("case", LEDGER_CASES, ids=[c[0] for c in LEDGER_CASES])
def test_courier_ledger_golden(spark, case):
    name, sums, rates, tips, avg, fee, m_pay, m_rew, o_pay, o_rew = case
    rows = [(f"o{i}", "d", "c1", "r", ts("2023-05-31 23:50:00"), r, D(s), D(t))
            for i, (s, r, t) in enumerate(zip(sums, rates, tips))]
    facts = spark.createDataFrame(rows, "order_key string, delivery_id string, courier_id string, restaurant_id string, "
                                        "order_ts timestamp_ntz, rate int, order_sum decimal(14,2), tip_sum decimal(14,2)")
    couriers = spark.createDataFrame([("c1", "Courier")], "courier_id string, courier_name string")
    month = m.courier_ledger(facts, couriers, "month").collect()[0]
    per_order = m.courier_ledger(facts, couriers, "order").collect()[0]
    assert (month["settlement_year"], month["settlement_month"]) == (2023, 5)
    assert str(month["rate_avg"]) == avg and str(month["order_processing_fee"]) == fee
    assert str(month["courier_order_sum"]) == m_pay and str(month["courier_reward_sum"]) == m_rew
    assert str(per_order["courier_order_sum"]) == o_pay and str(per_order["courier_reward_sum"]) == o_rew


def test_settlement_golden_with_doubled_bonus_event(spark):
    orders = spark.createDataFrame(
        [("o1", "2022-05-05 10:00:00", "2022-05-05 11:00:00", "CLOSED", ("r1",), ("u1",), [("p1", "Soup", D("100.00"), 1)])],
        "_id string, date string, update_ts string, final_status string, restaurant struct<id string>, "
        "user struct<id string>, order_items array<struct<id string, name string, price decimal(14,2), quantity int>>")
    users = spark.createDataFrame([("u1", "A", "a", "2022-01-01 00:00:00")], "_id string, name string, login string, update_ts string")
    rests = spark.createDataFrame([("r1", "Kitchen", [("p1", "Soup", D("100.00"))], "2022-01-01 00:00:00")],
                                  "_id string, name string, menu array<struct<_id string, name string, price decimal(14,2)>>, "
                                  "update_ts string")
    # made-up bonus event, replayed under a second id with identical content
    payload = ('{"user_id": 1, "order_id": "o1", "order_date": "2022-05-05 10:00:00", "product_payments": '
               '[{"product_id": "p1", "product_name": "Soup", "price": 100.00, "quantity": 1, "product_cost": 100.00, '
               '"bonus_payment": 0.00, "bonus_grant": 5.00}]}')
    outbox = spark.createDataFrame([(1, ts("2022-05-05 11:01:00"), "bonus_transaction", payload),
                                    (2, ts("2022-05-05 11:02:00"), "bonus_transaction", payload)],
                                   "id bigint, event_ts timestamp_ntz, event_type string, event_value string")
    loaded = m.loaded_orders(m.order_states(orders), users, rests)
    sales = m.product_sales_with_orders(loaded, rests, outbox)
    r = m.settlement_report(sales, m.dm_restaurants(rests)).collect()
    assert len(r) == 1
    r = r[0]
    assert r["orders_count"] == 1 and str(r["orders_total_sum"]) == "100.00"
    assert str(r["orders_bonus_payment_sum"]) == "0.00" and str(r["orders_bonus_granted_sum"]) == "5.00"
    assert str(r["order_processing_fee"]) == "25.00" and str(r["restaurant_reward_sum"]) == "75.00"


# ----------------------------------------------------------------------------- keyed operators


def _versions(spark, rows):
    return spark.createDataFrame([(k, ts(t), n) for k, t, n in rows], "rid string, active_from timestamp_ntz, name string")


def test_scd2_merge_in_batches_equals_one_load(spark):
    rows = [("r1", "2022-01-01 00:00:00", "A"), ("r1", "2022-03-01 00:00:00", "A2"), ("r1", "2022-02-01 00:00:00", "A1"),
            ("r2", "2022-01-05 00:00:00", "B"), ("r1", "2022-03-01 00:00:00", "A2")]
    full = scd2_merge(None, _versions(spark, rows), ["rid"])
    step = scd2_merge(scd2_merge(None, _versions(spark, rows[:2]), ["rid"]), _versions(spark, rows[2:]), ["rid"])
    assert sorted(map(tuple, step.collect())) == sorted(map(tuple, full.collect()))
    by_key = {}
    for r in full.collect():
        by_key.setdefault(r["rid"], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["active_from"])
        assert all(a["active_to"] == b["active_from"] for a, b in zip(versions, versions[1:]))
        assert sum(r["active_to"] == ts("2099-12-31 00:00:00") for r in versions) == 1


def test_global_position_matches_a_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).cast("string").alias("k"))
    got = [(r["k"], r["position"]) for r in with_global_position(df, ["k"], partitions=7).collect()]
    want = sorted(r["k"] for r in df.collect())
    assert sorted(got, key=lambda x: x[1]) == [(k, i) for i, k in enumerate(want)]


def test_restaurant_menu_as_of_takes_the_valid_version(spark, tmp_path):
    from larder.plans.analytics import restaurant_menu_as_of
    from larder.sources.tables import SOURCE_SCHEMAS

    def item(pid, name, price):
        return (pid, name, Decimal(price))

    rows = [
        # r1: the 2022 menu is valid at the instant; its repeated item keeps the first listing
        ("r1", "Old Name", [item("p1", "Soup", "5.00"), item("p2", "Tea", "1.00"), item("p1", "Soup x", "9.00")],
         "2022-01-01 00:00:00"),
        ("r1", "Old Name", [item("p1", "Soup", "5.00"), item("p2", "Tea", "1.00"), item("p1", "Soup x", "9.00")],
         "2022-01-01 00:00:00"),
        # a later version drops p2 and reprices p1, but is not valid yet
        ("r1", "New Name", [item("p1", "Soup", "6.00")], "2023-06-01 00:00:00"),
        # r2 opens after the instant, so it has no menu then
        ("r2", "Late", [item("p3", "Pie", "4.00")], "2023-02-01 00:00:00"),
        # r3's newest version starts exactly at the instant and has no menu
        ("r3", "Empty", [item("p4", "Cake", "3.00")], "2022-05-01 00:00:00"),
        ("r3", "Empty", None, "2023-01-01 00:00:00"),
    ]
    base = str(tmp_path)
    spark.createDataFrame(rows, SOURCE_SCHEMAS["restaurant_docs"]).write.parquet(f"{base}/restaurant_docs.parquet")
    got = sorted(tuple(r) for r in restaurant_menu_as_of(spark, base, "2023-01-01 00:00:00").collect())
    assert got == [
        ("r1", "Old Name", datetime(2022, 1, 1), "p1", "Soup", Decimal("5.00")),
        ("r1", "Old Name", datetime(2022, 1, 1), "p2", "Tea", Decimal("1.00")),
    ]


def test_payments_leave_out_product_names():
    from larder.functions.payloads import PRODUCT_PAYMENT

    assert "product_name" not in PRODUCT_PAYMENT.names

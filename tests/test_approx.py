"""Approximate dashboards stay within their error bounds of the exact answers."""

import os

import pytest

from larder.plans import approx as ap
from tests.compare import duck_rows

STATES = """
WITH s AS (SELECT * FROM order_docs
           QUALIFY row_number() OVER (PARTITION BY _id ORDER BY CAST(update_ts AS TIMESTAMP) DESC) = 1)
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_bounds(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r[0], r[1], r[2]): r[3] for r in ap.approx_distinct_customers(spark, base).collect()}
    _, exact = duck_rows(base, STATES + """
        SELECT restaurant.id, year(CAST(date AS TIMESTAMP)), month(CAST(date AS TIMESTAMP)), count(DISTINCT "user".id)
        FROM s WHERE final_status = 'CLOSED' GROUP BY ALL""")
    want = {(r[0], r[1], r[2]): r[3] for r in exact}
    assert got.keys() == want.keys()
    errors = []
    for k, n in want.items():
        if n <= 100:
            assert got[k] == n, (k, got[k], n)
        rel = abs(got[k] - n) / max(n, 1)
        assert rel <= 0.15
        errors.append(rel <= 0.05)
    assert sum(errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_quantiles_within_rank_bounds(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r[0], r[1], r[2]): r for r in ap.approx_delivery_time_quantiles(spark, base).collect()}
    _, rows = duck_rows(base, STATES + """,
        d AS (SELECT * FROM delivery_feed QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY pulled_at DESC) = 1)
        SELECT s.restaurant.id, year(CAST(s.date AS TIMESTAMP)), month(CAST(s.date AS TIMESTAMP)),
               list(sort_key) FROM (
          SELECT s.*, (epoch_us(TRY_CAST(d.delivery_ts AS TIMESTAMP)) - epoch_us(CAST(s.date AS TIMESTAMP))) / 60000000.0
                 AS sort_key, d.delivery_id
          FROM d JOIN s ON s._id = d.order_id WHERE s.final_status = 'CLOSED') s GROUP BY ALL""")
    assert len(rows) == len(got)
    for r in rows:
        vals = sorted(v for v in r[3] if v is not None)
        g = got[(r[0], r[1], r[2])]
        assert g["deliveries"] == len(r[3])
        n = len(vals)
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, g["p50_minutes"]), (0.9, g["p90_minutes"])):
            if not vals:
                continue
            ranks = [i for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks and min(abs(i - q * n) for i in ranks) <= slack + 1


def test_heavy_hitters(spark, sf001):
    got = {r["product_id"]: r["quantity_approx"] for r in ap.approx_heavy_hitter_products(spark, sf001).collect()}
    _, rows = duck_rows(sf001, STATES + """
        SELECT it.id, sum(it.quantity) FROM (SELECT unnest(order_items) AS it FROM s WHERE final_status = 'CLOSED')
        WHERE it.quantity IS NOT NULL GROUP BY 1""")
    exact = {r[0]: r[1] for r in rows}
    total = sum(exact.values())
    assert len(got) <= 20
    for p, q in exact.items():
        if q >= 0.01 * total:
            assert p in got
    for p, q in got.items():
        assert abs(q - exact[p]) <= 0.01 * total and exact[p] >= 0.005 * total

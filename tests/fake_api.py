"""A stand-in REST list endpoint for reader tests; all records are made up for the tests."""

from datetime import datetime, timedelta
from decimal import Decimal

COURIERS = [{"_id": f"c{i:04d}", "name": f"Courier {i}"} for i in range(237)]
# deliveries with many shared timestamps, to catch records lost at page or slice edges
BASE = datetime(2023, 1, 1)
DELIVERIES = [{"delivery_id": f"d{i:05d}", "delivery_ts": (BASE + timedelta(minutes=(i // 7) * 13)).strftime(
    "%Y-%m-%d %H:%M:%S")} for i in range(500)]


def couriers(url, params, headers):
    assert headers.get("X-API-KEY") == "made-up-key"
    rows = sorted(COURIERS, key=lambda r: r[params["sort_field"]])
    off, lim = int(params["offset"]), min(int(params["limit"]), 50)
    return rows[off:off + lim]


def deliveries(url, params, headers):
    rows = [r for r in DELIVERIES if params["from"] <= r["delivery_ts"] < (params["to"] or "9")]
    rows.sort(key=lambda r: r["delivery_id"])
    off, lim = int(params["offset"]), min(int(params["limit"]), 50)
    return rows[off:off + lim]


FAILURES = []


def unsteady(url, params, headers):
    """Fails twice, then serves one page of exact and whole amounts."""
    if len(FAILURES) < 2:
        FAILURES.append(1)
        raise ConnectionError("made-up failure")
    return [] if int(params["offset"]) else [{"id": "a", "sum": Decimal("12.35")}, {"id": "b", "sum": 7}, {"id": "c"}]


def growing(url, params, headers):
    """The deliveries that exist so far, up to the time in ``upto``."""
    rows = [r for r in DELIVERIES if params["from"] <= r["delivery_ts"] < (params.get("to") or "9") and r["delivery_ts"] <= params["upto"]]
    rows.sort(key=lambda r: r[params["sort_field"]], reverse=params["sort_direction"] == "desc")
    return rows[int(params["offset"]):int(params["offset"]) + int(params["limit"])]

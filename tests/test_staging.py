"""Staging loads, envelopes, cursor scans and record validation."""

import json
import os
from datetime import datetime
from decimal import Decimal

import pytest

from larder.plans import staging as st
from larder.sources.tables import load_sources
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (st.stage_bonus_ranks, st.STAGE_BONUS_RANKS_SQL),
    (st.stage_bonus_users, st.STAGE_BONUS_USERS_SQL),
    (st.stage_bonus_events, st.STAGE_BONUS_EVENTS_SQL),
    (st.scan_outbox_since_id, st.SCAN_OUTBOX_SINCE_ID_SQL),
    (st.keyset_page_outbox, st.KEYSET_PAGE_OUTBOX_SQL),
    (st.scan_documents_since, st.SCAN_DOCUMENTS_SINCE_SQL),
    (st.offset_page_documents, st.OFFSET_PAGE_DOCUMENTS_SQL),
    (st.couriers_api_snapshot, st.COURIERS_API_SNAPSHOT_SQL),
    (st.deliveries_time_window, st.DELIVERIES_TIME_WINDOW_SQL),
    (st.job_high_water_marks, st.JOB_HIGH_WATER_MARKS_SQL),
    (st.validate_delivery_records, st.VALIDATE_DELIVERY_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staging_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, base), base, sql)


def _latest_docs(base, table, key, order):
    cols, rows = duck_rows(base, f"SELECT * FROM {table} QUALIFY row_number() OVER "
                                 f"(PARTITION BY {key} ORDER BY {order} DESC) = 1")
    return {r[cols.index(key)]: dict(zip(cols, r)) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_envelope_round_trips(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    staged = {r["object_id"]: r for r in st.stage_order_orders(spark, base).collect()}
    expected = _latest_docs(base, "order_docs", "_id", "CAST(update_ts AS TIMESTAMP)")
    assert staged.keys() == expected.keys()
    for k, row in staged.items():
        doc = json.loads(row["object_value"], parse_float=Decimal)
        e = expected[k]
        assert doc["_id"] == e["_id"] and doc["date"] == e["date"] and doc["update_ts"] == e["update_ts"]
        assert doc.get("final_status") == e["final_status"]
        assert (doc.get("restaurant") or {}).get("id") == (e["restaurant"] or {}).get("id")
        assert (doc.get("user") or {}).get("id") == (e["user"] or {}).get("id")
        items = [(i.get("id"), i.get("name"), i.get("price"), i.get("quantity")) for i in (doc.get("order_items") or [])]
        want = [(i["id"], i["name"], i["price"], i["quantity"]) for i in (e["order_items"] or [])]
        assert items == want
        assert row["update_ts"] == datetime.fromisoformat(e["update_ts"])
        assert list(doc) == sorted(doc)


def test_envelopes_are_byte_stable_and_unescaped(spark, odd):
    a = st.order_json_envelope(spark, odd)
    text = " ".join(r["object_value"] for r in a.limit(2000).collect())
    assert "\\u" not in text
    b = st.order_json_envelope(spark, odd)
    left = {(r["object_id"], r["update_ts"]): r["object_value"] for r in a.collect()}
    right = {(r["object_id"], r["update_ts"]): r["object_value"] for r in b.collect()}
    assert left == right


@pytest.mark.parametrize("job,table,key", [(st.stage_order_users, "user_docs", "_id"),
                                           (st.stage_order_restaurants, "restaurant_docs", "_id")])
def test_document_staging_keeps_latest(spark, odd, job, table, key):
    staged = {r["object_id"]: json.loads(r["object_value"], parse_float=Decimal) for r in job(spark, odd).collect()}
    expected = _latest_docs(odd, table, key, "CAST(update_ts AS TIMESTAMP)")
    assert staged.keys() == expected.keys()
    for k, doc in staged.items():
        assert doc["update_ts"] == expected[k]["update_ts"]
        assert doc.get("name") == expected[k]["name"]


def test_api_staging_latest_pull(spark, odd):
    couriers = {r["object_id"]: json.loads(r["object_value"]) for r in st.stage_couriers(spark, odd).collect()}
    expected = _latest_docs(odd, "courier_feed", "_id", "pulled_at")
    assert {k: v["name"] for k, v in couriers.items()} == {k: v["name"] for k, v in expected.items()}
    deliveries = st.stage_deliveries(spark, odd).collect()
    exp = _latest_docs(odd, "delivery_feed", "delivery_id", "pulled_at")
    assert len(deliveries) == len(exp)
    for r in deliveries[:500]:
        doc = json.loads(r["object_value"], parse_float=Decimal)
        e = exp[r["object_id"]]
        assert doc.get("address") == e["address"] and doc.get("rate") == e["rate"]


def test_staging_batches_equal_one_load(spark, odd):
    src = load_sources(spark, odd)
    env = st.order_envelope(src.order_docs)
    first = env.where("update_ts < timestamp_ntz'2023-01-01 00:00:00'")
    rest = env.where("update_ts >= timestamp_ntz'2023-01-01 00:00:00'")
    # apply the later batch first: a late older version must not win
    two = st.stage_documents(st.stage_documents(None, rest), first)
    one = st.stage_documents(None, env)
    assert sorted(map(tuple, two.collect())) == sorted(map(tuple, one.collect()))


def test_keyset_pages_visit_every_row_once(spark, sf001):
    outbox = load_sources(spark, sf001).bonus_outbox
    seen, cursor = [], -1
    while True:
        page = [r["id"] for r in st.keyset_page(outbox, "id", cursor, 2000).collect()]
        if not page:
            break
        seen += page
        cursor = page[-1]
    assert seen == sorted(seen) and len(seen) == len(set(seen)) == outbox.count()


def test_offset_pages_cover_ties(spark):
    # made-up versions: many share one timestamp
    rows = [(f"id{i:03d}", "2022-01-01 00:00:00" if i < 30 else "2022-01-02 00:00:00", "OPEN") for i in range(45)]
    df = spark.createDataFrame(rows, "_id string, update_ts string, final_status string")
    got = []
    for skip in range(0, 50, 7):
        got += [r["_id"] for r in st.offset_page(df, ["update_ts", "_id"], skip, 7).collect()]
    assert got == sorted(got) and len(got) == 45
    pages = st.SortedPages(df, ["update_ts", "_id"], ranges=6)
    for skip in (0, 1, 28, 43, 45, 90):
        page = pages.page(skip, 7)
        assert [(r["position"], r["_id"]) for r in page.collect()] == [(i, got[i]) for i in range(skip, min(45, skip + 7))]
        assert len(page.inputFiles()) <= 6


def test_high_water_marks_keep_cursor_on_empty_batch(spark, sf001):
    src = load_sources(spark, sf001)
    marks = {r["job_name"]: r for r in st.high_water_marks(
        src.bonus_outbox, src.order_docs, src.delivery_feed,
        {"outbox": "999999999", "orders": "2099-01-01 00:00:00", "deliveries": "2099-01-01 00:00:00"}).collect()}
    assert marks["outbox"]["new_cursor"] == "999999999" and marks["outbox"]["batch_rows"] == 0
    assert marks["orders"]["new_cursor"] == "2099-01-01 00:00:00"


def test_adjacent_windows_partition_deliveries(spark, sf001):
    feed = load_sources(spark, sf001).delivery_feed
    cuts = [datetime(2021, 1, 1), datetime(2022, 6, 1), datetime(2022, 6, 1, 0, 0, 1), datetime(2030, 1, 1)]
    ids = []
    for lo, hi in zip(cuts, cuts[1:]):
        ids += [r["delivery_id"] for r in st.deliveries_in_window(feed, lo, hi).collect()]
    assert len(ids) == len(set(ids)) == feed.select("delivery_id").distinct().count()


def test_validation_splits(spark, odd, tmp_path):
    feed = load_sources(spark, odd).delivery_feed
    valid, rejected, written = st.write_checked_records(feed, str(tmp_path / "checked"))
    assert written == {"valid": valid.count(), "rejected": rejected.count()} and sum(written.values()) == feed.count()
    assert valid.columns == feed.columns and rejected.columns == [*feed.columns, "reasons"]
    assert rejected.where("size(reasons) = 0").count() == 0

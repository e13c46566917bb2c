"""Incremental runs, refreshes, held rows and the full load equal a full build."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from larder.plans import checks, model
from larder.sources.tables import  load_sources

CUT = datetime.datetime(2022, 9, 1)


def _files(store, name):
    return {os.path.join(folder, f) for folder, _, files in os.walk(f"{store.root}/{name}") for f in files if f.endswith(".parquet")}


def test_reconcile_settlement_passes(spark, odd):
    r = checks.reconcile_settlement(spark, odd).collect()
    assert len(r) == 1 and r[0]["test_result"] and r[0]["unmatched_rows"] == 0


@pytest.mark.parametrize("step", ["order_states", "latest_bonus_events"])
def test_reconcile_settlement_notices_a_wrong_model(spark, sf001, monkeypatch, step):
    right = getattr(model, step)
    monkeypatch.setattr(model, step, lambda df, *fields: right(df.where(F.xxhash64(df.columns[0]) % 5 != 0), *fields))
    assert not checks.reconcile_settlement(spark, sf001).first()["test_result"]


def test_order_states_leave_out_item_names(spark, sf001):
    items = model.order_states(load_sources(spark, sf001).order_docs).schema["order_items"].dataType.elementType
    assert items.names == ["id", "price", "quantity"]


def test_expected_settlement_reads_order_documents_once(spark, sf001):
    plan = checks.settlement_expected(load_sources(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "order_items#" in line for line in plan.splitlines()) == 1


def test_sales_shuffle_only_the_payments_they_read(spark, sf001):
    events = model.latest_bonus_events(load_sources(spark, sf001).bonus_outbox, ("product_id", "bonus_grant"))
    assert events.schema["product_payments"].dataType.elementType.names == ["product_id", "bonus_grant"]

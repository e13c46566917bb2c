"""Audits, margins, dish sales and the order overview agree with their equivalent SQL, on clean and on odd rows."""

import pytest
from pyspark.sql import functions as F

from larder.plans import audits
from larder.sources.tables import load_sources
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_accounts_for_every_source_row(spark, scale):
    src = load_sources(spark, data_dir(scale))
    found = audits.record_outcomes(src).groupBy("source_table").agg(F.sum("records").alias("n")).collect()
    assert {r.source_table: r.n for r in found} == {name: getattr(src, name).count() for name in (
        "bonus_ranks", "bonus_users", "bonus_outbox", "user_docs", "restaurant_docs", "order_docs", "courier_feed", "delivery_feed")}

"""larder: a Spark-native warehouse for food-delivery orders, loyalty bonuses and courier payouts.

Raw sources (a loyalty database, an order system's document change logs and a delivery
service's REST feed) are staged, modelled as dimensions and facts, and rolled up into two
payout marts: daily restaurant settlements and monthly courier ledgers. Every job is a
``DataFrame -> DataFrame`` function so that Catalyst plans it and the same code runs in
batch, incrementally or inside a Structured Streaming ``foreachBatch``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

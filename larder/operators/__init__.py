"""Reusable DataFrame operators: top-1 per key, upserts, versioned history, as-of joins,
paging and data-quality checks."""

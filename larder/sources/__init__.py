"""Readers for the raw source systems and paged access to them."""

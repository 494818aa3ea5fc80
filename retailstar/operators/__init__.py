"""Relational building blocks: deduplication, dense numbering, lookups, contracts."""

"""Staging schemas, department file readers, routing and table storage."""

"""Operators over log rows: filters, traffic aggregates, ordered views and audits."""

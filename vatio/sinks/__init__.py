"""Retry-safe writers for the readings table, the raw archive, the reject
table and the topic."""

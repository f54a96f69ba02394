"""Readers: the topic, meter history CSV exports and the stored tables."""

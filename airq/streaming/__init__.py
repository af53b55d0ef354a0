"""Structured Streaming jobs over the sensor topic: ingest to the lake,
running per-sensor aggregates, live KPIs and redelivery removal."""

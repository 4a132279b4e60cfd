"""Shipment-event analytics on Spark.

Raw scanner events land as JSON Lines per landing day.  This package validates
them, sets bad rows aside with their reasons, removes repeated events, enriches
them, writes date-partitioned Parquet, loads a star schema (hubs, partners,
calendar, facts) without ever double-counting, and answers reports over it, in
batch and as Structured Streaming jobs.

Layout:
  functions/  Column expressions (keys, time parsing, exact percentages, rules).
  operators/  DataFrame -> DataFrame building blocks.
  sources/    Landing zone, processed and quarantine zones, input tables, JDBC.
  plans/      Jobs: transform, load, ingest, and the reports over the star.
  streaming/  Streaming ingest, deduplication, quarantine and windowed alerts.
"""

__all__ = ["schemas"]

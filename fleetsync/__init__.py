"""Fleet telemetry sync on Spark.

Builds the point-in-time roster of active own-fleet vehicles, classifies and
normalises the daily statistics a telemetry API returned for them, and merges
the typed daily rows into a consolidated history with column-selective upserts.
Every step is a DataFrame transformation, so the same code runs on a laptop
and on a cluster.
"""

__all__ = ["schemas"]

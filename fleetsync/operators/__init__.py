"""DataFrame operators of the telemetry sync."""

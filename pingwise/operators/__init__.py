"""DataFrame operators: spatial matching, rollups, analytics, catalogue, messages, telemetry."""

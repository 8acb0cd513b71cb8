"""Charts, rollups and alerts over database telemetry."""

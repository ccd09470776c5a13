"""Output sinks: Parquet tables with idempotent writes."""

"""Data sources: Parquet tables (batch and streaming), Kafka topics and result logs."""

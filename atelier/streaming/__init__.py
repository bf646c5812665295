"""Structured Streaming ingestion into the warehouse and the report."""

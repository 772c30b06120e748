"""Structured Streaming forms of ingestion: landing pages continuously, keeping state current."""

"""Spark-native ingest and analysis of Q&A forum data dumps."""

"""Structured Streaming versions of ingestion, the warehouse load and some reports.

``sinks`` turns streams into jobs that the caller starts with any trigger. ``replay`` runs those
jobs over previously landed data.
"""

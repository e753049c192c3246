"""Audit reports on data quality, deliveries, revisions and sensors."""

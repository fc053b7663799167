"""Serving layer: the monthly table with every loaded ingest, and the dashboard views."""

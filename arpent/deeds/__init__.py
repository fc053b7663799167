"""Analyses that need source columns not stored in silver: deed pricing, resales and maps."""

"""Structured Streaming versions of the pipeline layers, for incrementally arriving data.

Sales can be reported years late, so no job sets a watermark and late data is never dropped.
"""

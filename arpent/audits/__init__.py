"""Data quality audits of the stored layers: cleaning rules, ingest revisions and load coverage."""

"""Bronze layer: raw text records in gzip CSV, partitioned by ingest, year and department."""

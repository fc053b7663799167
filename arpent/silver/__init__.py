"""Silver layer: typed deed lines, with every ingest kept as a version of its department and year."""

"""Gold layer: deduplicated sales with a plausible price per m², and their monthly statistics."""

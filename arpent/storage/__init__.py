"""Storage for results: warehouse catalog tables and the cluster's shared scratch space."""

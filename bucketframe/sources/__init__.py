"""Storage layer: bucket implementations, saved tables, manifests and scratch space."""

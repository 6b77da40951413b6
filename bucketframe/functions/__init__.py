"""Column expressions for object keys, bodies, metadata and timestamps."""

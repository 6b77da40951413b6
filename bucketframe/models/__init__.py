"""Models trained on the transfer log, for planning future copies."""

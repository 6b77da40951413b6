"""End-to-end jobs that read or modify buckets and record their actions in a ledger."""

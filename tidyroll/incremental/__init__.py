"""Persisted results that are updated incrementally. Applying a batch is idempotent."""

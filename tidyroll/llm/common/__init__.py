"""Shared utilities for corpus operators: tokenization, array operations, batching and tiling."""

"""Entity resolution: find and merge records of the same person that exact deduplication misses."""

"""Record linkage for duplicate cases that exact matching misses."""

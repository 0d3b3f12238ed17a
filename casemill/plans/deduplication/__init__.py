"""Deduplication jobs: reduce loaded reports to unique cases, in stages or end to end, and audit the results."""

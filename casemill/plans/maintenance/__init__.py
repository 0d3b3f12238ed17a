"""Incremental table maintenance and case change history."""

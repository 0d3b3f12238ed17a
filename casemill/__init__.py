"""Spark jobs that transform quarterly extracts of adverse drug event reports into deduplicated cases for analysis."""

__version__ = "0.1.0"

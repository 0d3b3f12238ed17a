"""Descriptive summaries of cases, therapies and raw reports."""

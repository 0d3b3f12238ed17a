"""Acquisition jobs: plan downloads from saved pages, check downloaded archives and extract their files."""

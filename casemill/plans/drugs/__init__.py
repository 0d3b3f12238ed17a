"""Jobs that standardize free-text drug names."""

"""I/O for input tables, raw files, archives, web pages and stored results."""

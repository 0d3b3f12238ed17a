"""Data quality checks on the input tables: profiling, validation, referential integrity, conflicts and timeliness."""

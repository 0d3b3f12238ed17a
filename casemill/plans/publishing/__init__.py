"""Detail tables for analysts, combined across both eras and joined to the unique cases."""

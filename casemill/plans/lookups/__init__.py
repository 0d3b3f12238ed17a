"""Drug product and country lookup tables."""

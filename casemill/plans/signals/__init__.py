"""Signal detection for drug-reaction pairs reported disproportionately often in the unique cases."""

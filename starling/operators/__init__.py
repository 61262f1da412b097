"""Generic DataFrame operators: keyed picks, load modes, sequences, quality checks."""

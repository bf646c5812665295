"""Generic DataFrame operators: candidate resolution, surrogate keys, merges, constraint checks."""

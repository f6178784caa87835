"""Column expressions shared by the operators: tokens, ids, thresholds, patterns, names."""

"""Column expressions shared by the operators: exact ratios, text predicates, label parsing."""

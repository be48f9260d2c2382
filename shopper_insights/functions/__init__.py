"""Column expressions shared by the operators: UTC time parts, counts and ratios, text checks."""

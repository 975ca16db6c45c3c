"""Column expressions and Arrow helpers used by the operators."""

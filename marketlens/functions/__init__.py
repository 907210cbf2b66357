"""Column builders and small-table helpers shared by the operators."""

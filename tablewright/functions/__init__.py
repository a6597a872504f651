"""Column helpers and fixed token lists shared by the operators."""

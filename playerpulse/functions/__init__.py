"""Column expressions: window predicates, exact ratios and business rules."""

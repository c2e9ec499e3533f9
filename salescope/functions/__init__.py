"""Column expressions: revenue, periods, regions, labels and exact rounding."""

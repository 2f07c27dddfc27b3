"""Column expressions: missing-value rules, time and calendar arithmetic, projections, names."""

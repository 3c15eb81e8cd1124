"""Column expressions: multi-valued cells, dates and durations."""

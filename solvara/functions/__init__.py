"""Column expressions: cell parsing, deterministic random values, array arithmetic and metric formulas."""

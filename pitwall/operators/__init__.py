"""Relational building blocks that Spark has no single operator for: top-1 per group,
time-interval joins and nearest-sample (as-of) joins, plus the data-quality checks."""

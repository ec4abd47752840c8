"""Data quality and operations: source audits, warehouse checks and load health monitoring."""

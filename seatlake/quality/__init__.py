"""Data quality checks, cross-layer audits and feed monitoring."""

"""Data quality checks and audits of how the cleaning rules affect reported metrics."""

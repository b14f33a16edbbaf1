"""Column expressions for parsing, cleaning and labelling values."""

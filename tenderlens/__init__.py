"""Public-procurement analytics on Apache Spark: from raw award exports to marts and reports."""

__version__ = "0.1.0"

"""Statistical models of notices and buyers."""

"""Vendor analysis: winner field parsing, entity resolution and network analysis."""

"""Data profiling of raw exports, used to choose the cleaning rules."""

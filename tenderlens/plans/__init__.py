"""DataFrame transformations for the core pipeline: cleaning, staging, marts and reports."""

"""Read input tables and CSV files, and publish results."""

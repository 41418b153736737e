"""Silver layer: exports with standardized warehouse column names and data types."""

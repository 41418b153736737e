"""Data quality profiling and checks for the raw tables and the star schema."""

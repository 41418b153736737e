"""Sales reports on the current deals, the main use case for the star schema."""

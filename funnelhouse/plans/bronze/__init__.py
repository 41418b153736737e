"""Bronze layer: ingest each board's deals from the CRM and store them in raw form."""

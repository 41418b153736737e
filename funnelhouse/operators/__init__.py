"""Generic DataFrame transformations with no CRM-specific logic."""

"""PySpark pipelines that build a star schema and sales analytics from CRM lead exports."""

__version__ = "0.1.0"

"""Models trained on the exports using Spark MLlib and DataFrame aggregations."""

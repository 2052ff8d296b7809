"""Named jobs and reports. Each takes a SparkSession and the folder holding the
Parquet tables, reads what it needs and returns the result DataFrame."""

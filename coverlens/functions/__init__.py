"""Column expressions shared by the reports. All are built-in Spark expressions (no Python UDFs)."""

"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables, and returns the result as a DataFrame (lazily, unless the job's
purpose is to store or publish a table, which it then does)."""

"""Batch jobs. Each takes a SparkSession and either a directory of tables or a Workspace, and returns its result."""

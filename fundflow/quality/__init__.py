"""Data quality checks that report input issues as DataFrames."""

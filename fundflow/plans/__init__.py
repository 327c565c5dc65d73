"""End-to-end jobs. Each takes a SparkSession and the raw data directory and returns a DataFrame.

Jobs that write output take an ``output_dir`` and return their main table as stored. If it is
omitted, they write to temporary storage that lasts for the lifetime of the application.
"""

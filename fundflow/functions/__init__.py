"""Column expressions for parsing, calendars and financial formulas, using only Spark built-ins."""

"""Column expressions: lenient clock times, flight delay, report text."""

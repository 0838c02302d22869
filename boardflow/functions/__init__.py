"""Column expressions: text cleaning, CSV fields, numbers, times and JSON."""

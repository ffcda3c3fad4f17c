"""Column expressions for parsing numbers, dates and durations from strings, and for name matching."""

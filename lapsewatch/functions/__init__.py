"""Column expressions and array conversions shared by all jobs."""

"""Column expressions and executor-side conversions shared across jobs."""

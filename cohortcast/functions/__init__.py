"""Column expressions for strict JSON, timestamps, member fields and platform rules."""

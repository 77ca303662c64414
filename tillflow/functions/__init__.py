"""Column expressions for strict JSON parsing, typed values and exact arithmetic."""

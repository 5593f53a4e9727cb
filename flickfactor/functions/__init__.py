"""Column expressions and small executor-side numpy helpers."""

"""Column expressions and small executor-side helpers that operate on a single value or Arrow batch."""

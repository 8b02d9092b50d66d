"""Column expressions, and the small per-file helpers that run inside tasks."""

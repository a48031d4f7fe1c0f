"""Column expressions, and the few NumPy helpers that run inside tasks."""

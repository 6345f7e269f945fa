"""Column expressions used across the jobs."""

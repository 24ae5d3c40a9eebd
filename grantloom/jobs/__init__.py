"""Idempotent batch jobs. Each can be rerun after an interruption and produces the same result."""

"""Idempotent batch jobs. Each takes paths and plans its work for all days at once."""

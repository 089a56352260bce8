"""Batch queries and jobs, with one package per domain."""

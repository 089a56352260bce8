"""Timestamp, JSON and string column expressions used by the operators."""

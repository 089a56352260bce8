"""Snapshot history, time travel and audits for the stored aggregate tables."""

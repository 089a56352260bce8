"""Monitoring, sampling, archiving and repair for the dead-letter queue (DLQ)."""

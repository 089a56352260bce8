"""Batch jobs for five-minute window counts and audits of events dropped by watermarks."""

"""Data sources and sinks: topics, input tables and versioned output tables."""

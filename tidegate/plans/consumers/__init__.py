"""Topic offsets and consumer group lag."""

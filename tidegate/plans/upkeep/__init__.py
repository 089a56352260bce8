"""Table maintenance: compaction, expiration, merges, rollback and schema evolution."""

"""Default thresholds and intervals for jobs, used unless the caller overrides them."""

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Freshness gate: how far event time may lag or lead arrival time.
MAX_LAG_MS = DAY_MS
MAX_LEAD_MS = MINUTE_MS

# Streaming job.
WINDOW_MS = 5 * MINUTE_MS
WATERMARK_DELAY_MS = 2 * MINUTE_MS
COMMIT_INTERVAL_SECONDS = 60
CHECKPOINT_TIMEOUT_MS = MINUTE_MS
CONSUMER_GROUP = "quality-job"

# Dead-letter rate thresholds for warning and critical monitoring status.
WARNING_RATE = 0.05
CRITICAL_RATE = 0.10

# Table maintenance.
TARGET_FILE_BYTES = 268_435_456
RETENTION_DAYS = 7
MAX_TABLE_ROWS = 500_000_000
MAX_SNAPSHOT_AGE_MS = 2 * HOUR_MS

"""Event fields, allowed values and explicit schemas for all input tables. No schema is inferred."""

# Allowed values for `event_type` and `device_type`.
EVENT_TYPES = ("page_view", "click", "search", "play", "pause", "seek", "error")
DEVICE_TYPES = ("desktop", "mobile", "tablet", "tv")

# Event payload keys, in serialization order.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "country_code",
    "device_type",
    "timestamp_ms",
    "duration_ms",
    "extra",
)
TYPED_FIELDS = tuple(field for field in EVENT_FIELDS if field != "extra")
TEXT_FIELDS = (
    "event_id",
    "session_id",
    "event_type",
    "page_url",
    "country_code",
    "device_type",
)
REQUIRED_FIELDS = (*TEXT_FIELDS, "timestamp_ms")

MAIN_TOPIC = "page_events"
DEAD_LETTER_TOPIC = "dlq_events"
NAMESPACE = "default"
RAW_TABLE = "page_events_raw"
AGGREGATE_TABLE = "page_events_aggregated"

# The columns that identify a message within its topic.
POSITION_COLUMNS = ("partition_id", "msg_offset")

RAW_EVENT_SCHEMA = (
    "event_id string, user_id string, session_id string, event_type string, page_url string, "
    "country_code string, device_type string, timestamp_ms bigint, duration_ms int, "
    "extra map<string, string>, ingested_at timestamp_ntz"
)
RAW_PARTITIONS = ("ingested_day", "event_type")

AGGREGATE_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, event_type string, "
    "country_code string, event_count bigint, unique_users bigint, processed_at timestamp_ntz, "
    "event_date date"
)
AGGREGATE_COLUMNS = tuple(field.split()[0] for field in AGGREGATE_SCHEMA.split(", "))
AGGREGATE_PARTITIONS = ("event_type", "event_date")

# All timestamps are stored without a time zone and interpreted as UTC.
TABLE_SCHEMAS = {
    MAIN_TOPIC: (
        "partition_id bigint, msg_offset bigint, arrived_at timestamp_ntz, msg_key string, "
        "payload binary"
    ),
    DEAD_LETTER_TOPIC: (
        "partition_id bigint, msg_offset bigint, arrived_at timestamp_ntz, payload binary"
    ),
    "consumer_offsets": (
        "consumer_group string, topic string, partition_id bigint, committed_offset bigint, "
        "committed_at timestamp_ntz"
    ),
    RAW_TABLE: RAW_EVENT_SCHEMA,
    "table_snapshots": (
        "snapshot_id bigint, table_id bigint, seq_no bigint, parent_id bigint, "
        "committed_at timestamp_ntz, operation string"
    ),
    "data_files": (
        "file_id bigint, table_id bigint, file_path string, event_type string, event_date date, "
        "size_bytes bigint, added_seq bigint, removed_seq bigint"
    ),
    AGGREGATE_TABLE: f"file_id bigint, {AGGREGATE_SCHEMA}",
    "job_polls": "table_id bigint, job_id string, job_state string, polled_at timestamp_ntz",
    "job_checkpoints": (
        "job_id string, checkpoint_id bigint, triggered_at timestamp_ntz, status string, "
        "duration_ms bigint, state_bytes bigint"
    ),
    "metric_samples": (
        "job_id string, metric_name string, subtask int, scraped_at timestamp_ntz, "
        "sample_value double"
    ),
    "site_events": (
        "partition_id bigint, msg_offset bigint, arrived_at timestamp_ntz, site_id bigint, "
        "payload binary"
    ),
    "site_window_counts": f"site_id bigint, {AGGREGATE_SCHEMA}",
}

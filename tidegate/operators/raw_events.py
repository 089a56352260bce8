"""Convert parsed messages to rows of the typed event table, without applying quality gates."""

from pyspark.sql import DataFrame

from tidegate.functions.json_tokens import string_map
from tidegate.schemas import (
    EVENT_FIELDS,
    POSITION_COLUMNS,
    REQUIRED_FIELDS,
    TYPED_FIELDS,
)

RAW_COLUMNS = (*EVENT_FIELDS, "ingested_at")

DURATION_OUT_OF_RANGE = "duration_ms does not fit 32 bits"


def prepare_load(parsed: DataFrame) -> DataFrame:
    """Return each message's position and table columns, with a `reason` if it cannot be loaded."""
    duration = "try_cast(duration_ms AS int)"
    is_overflow = f"duration_ms IS NOT NULL AND {duration} IS NULL"
    reason = f"coalesce(error, if({is_overflow}, '{DURATION_OUT_OF_RANGE}', NULL))"
    return parsed.selectExpr(
        *POSITION_COLUMNS,
        f"{reason} AS reason",
        f"if({reason} IS NULL, NULL, payload) AS payload",
        *[field for field in TYPED_FIELDS if field != "duration_ms"],
        f"{duration} AS duration_ms",
        f"{string_map('members.extra')} AS extra",
        "arrived_at AS ingested_at",
    )


def select_loadable(prepared: DataFrame) -> DataFrame:
    """Return the prepared messages that can be loaded."""
    return prepared.where("reason IS NULL")


def select_quarantined(prepared: DataFrame) -> DataFrame:
    """Return rejected messages with their raw payload and failure reason."""
    return prepared.where("reason IS NOT NULL").selectExpr(
        *POSITION_COLUMNS, "ingested_at AS arrived_at", "payload", "reason"
    )


def as_raw_rows(events: DataFrame) -> DataFrame:
    """Select the raw table's columns. The write fails if a required column contains a null."""
    required = (*REQUIRED_FIELDS, "ingested_at")
    columns = [
        (
            f"coalesce({name}, raise_error('{name} must not be null')) AS {name}"
            if name in required
            else name
        )
        for name in RAW_COLUMNS
    ]
    return with_ingested_day(events.selectExpr(*columns))


def with_ingested_day(events: DataFrame) -> DataFrame:
    """Add the `ingested_day` partition column."""
    return events.selectExpr("*", "date(ingested_at) AS ingested_day")

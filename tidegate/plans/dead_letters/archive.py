"""A typed archive of the dead-letter topic, with duplicates from at-least-once delivery removed."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.columns import aliased_columns
from tidegate.operators.letters import parse_dead_letters
from tidegate.schemas import POSITION_COLUMNS
from tidegate.session import cached
from tidegate.sources.snapshot_table import SnapshotTable
from tidegate.sources.storage import resolve_output_folder
from tidegate.sources.tables import read_dead_letter_topic

# ISO 8601 timestamp with up to six fractional digits and a required `Z` or UTC offset.
_ISO_TIME = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def deduplicate_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Deduplicate byte-identical dead letters, keeping the earliest of each.

    Returns typed columns, with the number of occurrences in `copies`.
    """
    columns = f"arrived_at, {', '.join(POSITION_COLUMNS)}, reason_prefix, reason, event, failed_at_text"
    local_time, zone = (
        f"regexp_extract(failed_at_text, r'{_ISO_TIME}', {group_index})"
        for group_index in (1, 2)
    )
    utc_offset = f"try_cast(replace({zone}, 'Z', '00:00') AS INTERVAL HOUR TO MINUTE)"
    failed_at = (
        f"coalesce(try_cast({local_time} AS timestamp_ntz) - {utc_offset}, arrived_at)"
    )
    colon_position = "nullif(instr(reason, ':'), 0)"
    return (
        dead_letters.groupBy(*aliased_columns(digest="unhex(sha2(payload, 256))"))
        .agg(*aliased_columns(earliest=f"min(struct({columns}))", copies="count(*)"))
        .select("earliest.*", "copies")
        .selectExpr(
            *POSITION_COLUMNS,
            "reason_prefix",
            f"substr(reason, {colon_position} + 1) AS reason_detail",
            "event",
            f"{failed_at} AS failed_at",
            "date(failed_at) AS failed_date",
            "copies",
        )
    )


def archive_dead_letters(messages: DataFrame, output: str) -> SnapshotTable:
    """Upsert dead letters into `dlq_archive` and malformed rows into `quarantine`, by position."""
    with cached(parse_dead_letters(messages)) as parsed_df:
        malformed_df = parsed_df.where("NOT is_letter").select(*messages.columns)
        SnapshotTable.like(malformed_df, f"{output}/quarantine").upsert(
            malformed_df, POSITION_COLUMNS
        )
        dead_letters = deduplicate_dead_letters(parsed_df.where("is_letter"))
        archive = SnapshotTable.like(
            dead_letters, f"{output}/dlq_archive", ["failed_date"]
        )
        archive.upsert(dead_letters, [*POSITION_COLUMNS, "failed_date"])
    return archive


def dlq_archive_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the dead-letter topic into its archive and return the archive. Reruns are idempotent."""
    output = resolve_output_folder(spark, "dlq_archive_load", output)
    return archive_dead_letters(read_dead_letter_topic(spark, data_dir), output).read()

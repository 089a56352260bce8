"""Batch readers for the input tables in a data folder, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators.gates import validate_events, validate_messages
from tidegate.operators.letters import read_dead_letters
from tidegate.operators.parsing import parse_messages
from tidegate.schemas import (
    DEAD_LETTER_TOPIC,
    MAIN_TOPIC,
    POSITION_COLUMNS,
    RAW_TABLE,
    TABLE_SCHEMAS,
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, `<name>.parquet`, which may be a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, dropping the `batch` partition column added by streaming writes."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.drop("batch")


def read_main_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main topic's messages."""
    return read_table(spark, data_dir, MAIN_TOPIC)


def read_dead_letter_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dead-letter topic's messages."""
    return read_table(spark, data_dir, DEAD_LETTER_TOPIC)


def union_topics(main_df: DataFrame, dead_letter_df: DataFrame) -> DataFrame:
    """Union main and dead-letter messages, adding a `topic` column to identify their source."""
    main_df, dead_letter_df = (
        messages_df.selectExpr(
            f"'{topic}' AS topic", *POSITION_COLUMNS, "arrived_at", "payload"
        )
        for topic, messages_df in (
            (MAIN_TOPIC, main_df),
            (DEAD_LETTER_TOPIC, dead_letter_df),
        )
    )
    return main_df.unionByName(dead_letter_df)


def read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the main and dead-letter topics in a data folder."""
    return union_topics(
        read_main_topic(spark, data_dir), read_dead_letter_topic(spark, data_dir)
    )


def read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the main topic's messages."""
    return parse_messages(read_main_topic(spark, data_dir))


def judged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the main topic's messages, then apply the standard validation rules."""
    return validate_messages(read_main_topic(spark, data_dir))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parseable records from the dead-letter topic."""
    return read_dead_letters(read_dead_letter_topic(spark, data_dir))


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed event history without validating it."""
    return read_table(spark, data_dir, RAW_TABLE)


def read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the typed event history that pass the standard validation rules."""
    return validate_events(read_raw_events(spark, data_dir)).where("passed")


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of consumer group offset commits."""
    return read_table(spark, data_dir, "consumer_offsets")

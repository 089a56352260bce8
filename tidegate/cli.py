"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tidegate.jobs import JOBS
from tidegate.session import build_session
from tidegate.streaming import operations
from tidegate.views import run_sql

COMMANDS = (
    operations.run_job,
    operations.job_status,
    operations.job_dlq_monitor,
    operations.job_health,
    operations.job_history,
    operations.job_upkeep,
    run_sql,
    *JOBS,
)

# Argument type and help text by parameter name. Unlisted parameters can only be set from Python.
_OPTIONS = {
    "data_dir": (str, "folder that holds the input tables"),
    "output": (
        str,
        "folder of the job's tables and checkpoints; give the same one to resume",
    ),
    "topic": (
        str,
        "Parquet file or folder of messages, or a topic's name with --kafka-servers",
    ),
    "kafka_servers": (str, "Kafka bootstrap servers"),
    "dead_letters_to": (
        str,
        "folder for the dead letters, or their topic with --kafka-servers",
    ),
    "catalog_table": (str, "make the counts known as this [catalog.]namespace.table"),
    "table_format": (str, "create the catalog table in this installed format instead"),
    "table": (
        str,
        "catalog name or folder of the counts; by default the job's own folder",
    ),
    "take_over": (
        bool,
        "start although a killed application left the job recorded as running",
    ),
    "start_position": (str, "earliest or latest; only counts at the first start"),
    "commit_interval_seconds": (float, "time between commits"),
    "wait_seconds": (float, "how long to wait for the topic to become available"),
    "once": (bool, "process the backlog, then stop"),
    "even_if_stopped": (bool, "go ahead although the job is not running"),
    "tokenizer_dir": (str, "folder of the tokenizer files; by default $TOKENIZER_DIR"),
    "statement": (str, "Spark SQL statement"),
    "group": (str, "consumer group"),
    "threshold": (float, "level from which a row is flagged"),
    "delay_ms": (int, "watermark delay"),
    "gap_ms": (int, "idle time that ends a visit"),
    "min_idle_ms": (int, "silence beyond which a partition counts as idle"),
    "min_share": (float, "share of the messages from which a sender is reported"),
    "batches": (int, "number of steps in which a backlog is applied"),
    "size": (int, "size of the sample"),
    "limit": (int, "length of each ranking"),
    "target_bytes": (int, "file size that compaction aims for"),
    "retention_days": (int, "age beyond which snapshots expire"),
    "max_rows": (int, "row count beyond which a table fails validation"),
    "max_age_ms": (int, "snapshot age beyond which a table fails validation"),
    "undo_hours": (int, "how far to roll back"),
    "snapshot_id": (int, "snapshot to read"),
    "as_of": (
        datetime.fromisoformat,
        "past time to read at, ISO 8601, UTC unless it has a zone",
    ),
    "now": (
        datetime.fromisoformat,
        "time that ages count from; by default the newest commit's",
    ),
}


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = COMMANDS,
    description: str = "Quality gates, window counts and upkeep for clickstreams.",
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tidegate", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--save-to", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one command, and save its result or print the first rows."""
    options = vars((parser or build_parser()).parse_args(argv))
    job, master, save_to, num_rows = (
        options.pop(key) for key in ("job", "master", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidegate").setLevel(logging.INFO)
    result_df = job(
        build_session(f"tidegate {_to_kebab_case(job.__name__)}", master), **options
    )
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(num_rows, truncate=60)


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in _OPTIONS:
            continue
        flag, (arg_type, help_text), default = (
            f"--{_to_kebab_case(name)}",
            _OPTIONS[name],
            parameter.default,
        )
        if arg_type is bool:
            subparser.add_argument(flag, action="store_true", help=help_text)
        elif default is parameter.empty:
            subparser.add_argument(flag, type=arg_type, required=True, help=help_text)
        else:
            default_suffix = "" if default is None else f" (default: {default})"
            subparser.add_argument(
                flag, type=arg_type, default=default, help=help_text + default_suffix
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

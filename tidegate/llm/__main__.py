"""CLI entry point for the corpus jobs: `python -m tidegate.llm <command>`."""

from tidegate import cli
from tidegate.llm.jobs import JOBS

if __name__ == "__main__":
    cli.main(
        parser=cli.build_parser(JOBS, "Prepare text for training language models.")
    )

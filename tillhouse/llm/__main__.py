"""CLI for the corpus jobs: `python -m tillhouse.llm JOB --source FOLDER [options]`."""

from collections.abc import Sequence

from tillhouse import __main__ as command_line
from tillhouse.jobs import get_module_jobs
from tillhouse.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job, and save its result or show the first rows."""
    command_line.main(argv, get_module_jobs(jobs))


if __name__ == "__main__":
    main()

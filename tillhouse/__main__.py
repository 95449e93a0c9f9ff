"""Command-line entry point: `python -m tillhouse JOB --source FOLDER [options]`."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from tillhouse.jobs import Job, discover_jobs, summary
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import Pace


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of `jobs` (default: the discovered jobs) and write or preview its result."""
    parser = _parser(jobs or discover_jobs())
    options = vars(parser.parse_args(argv))
    job, source, output = (options.pop(name) for name in ("job", "source", "output"))
    warehouse_dir = options.pop("warehouse", None)
    database = options.pop("database", None)
    if database and not warehouse_dir:
        parser.error("--database needs --warehouse")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session(f"tillhouse {job.__name__}")
    if warehouse_dir:
        options["warehouse"] = Warehouse(spark, warehouse_dir, database)
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))

    result = job(spark, source, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = summary(job)
        subparser = subparsers.add_parser(
            name, help=description.replace("%", "%%"), description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.name == "warehouse":
            subparser.add_argument(
                flag, help="folder of the warehouse; without it, a trial run"
            )
            subparser.add_argument(
                "--database", help="also declare the tables in this database"
            )
        elif isinstance(default, Pace):
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all new files"
            )
            subparser.add_argument(
                "--every", help="keep running at this interval, e.g. '1 minute'"
            )
        elif parameter.annotation in (date, date | None):
            # Require dates: with a fixed default, scheduled runs would silently reprocess that day.
            subparser.add_argument(
                flag, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
            )
        elif default is None:
            subparser.add_argument(flag)
        else:
            subparser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )


if __name__ == "__main__":
    main()

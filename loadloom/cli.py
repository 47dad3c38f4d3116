"""Command-line interface for running a job by name on a directory of input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from loadloom.columns import Period
from loadloom.jobs import JOBS
from loadloom.plans.study import STAGES
from loadloom.session import build_session
from loadloom.sources.tables import read_table, write_table
from loadloom.streaming.batches import TriggerConfig

# Maps each optional job parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "output_dir": (
        "--output",
        {"help": "folder for the job's tables; run again with it to resume"},
    ),
    "stage": (
        "--stage",
        {"choices": STAGES, "help": "run only this stage and what it needs"},
    ),
    "merged_path": ("--merged", {"help": "start from this stored merged dataset"}),
    "first_load_before": (
        "--first-load-before",
        {"type": datetime.fromisoformat, "help": "end of the first load"},
    ),
    "first_days_before": (
        "--first-days-before",
        {"type": date.fromisoformat, "help": "end of a store's first days"},
    ),
    "files_per_delivery": (
        "--files-per-delivery",
        {"type": int, "help": "most input files in one commit"},
    ),
    "grace": (
        "--grace-hours",
        {
            "type": lambda text: timedelta(hours=float(text)),
            "help": "least time out of use",
        },
    ),
    "csv_dir": ("--csv", {"help": "folder of hourly CSV files"}),
    "coverage": (
        "--coverage",
        {"type": float, "help": "share of past errors that a band holds"},
    ),
}


def _parse_date_bound(text: str) -> date | None:
    return None if text == "open" else date.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--result",
            help="new folder for the returned table, which is otherwise only previewed",
        )
        command.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="format of --result",
        )
        for parameter, (flag, settings) in _OPTIONS.items():
            if parameter in parameters:
                command.add_argument(
                    flag, dest=parameter, default=argparse.SUPPRESS, **settings
                )
        if "settings" in parameters:
            defaults = parameters["settings"].default
            command.set_defaults(settings=defaults)
            command.add_argument(
                "--epoch-limit",
                type=int,
                default=defaults.epoch_limit,
                help="default: %(default)s",
            )
        if "period" in parameters:
            for bound, day in parameters["period"].default._asdict().items():
                command.add_argument(
                    f"--{bound}",
                    type=_parse_date_bound,
                    default=day,
                    help='a day, or "open"; default: %(default)s',
                )
        if "pace" in parameters:
            command.add_argument(
                "--files-per-batch", type=int, help="most input files in one batch"
            )
            command.add_argument(
                "--interval",
                help='keep running, with a batch this often, such as "5 minutes"',
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and preview its result."""
    options = vars(_build_parser().parse_args(argv))
    job_name, result_path, file_format = (
        options.pop(name) for name in ("job", "result", "format")
    )
    if "settings" in options:
        options["settings"] = replace(
            options["settings"], epoch_limit=options.pop("epoch_limit")
        )
    if "start" in options:
        options["period"] = Period(options.pop("start"), options.pop("end"))
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loadloom").setLevel(logging.INFO)

    spark = build_session()
    result = JOBS[job_name](spark, **options)
    if result_path:
        write_table(result, result_path, file_format)
        result = read_table(spark, result_path, result.schema, file_format)
    result.show()

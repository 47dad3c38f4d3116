"""Command-line interface for running a corpus job by name on a directory of input tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from loadloom.llm import queries
from loadloom.session import build_session
from loadloom.sources.tables import read_table, write_table

# Maps each optional job parameter to its CLI flag and help text.
_OPTIONS = {
    "output_dir": ("--output", "new folder for the archives"),
    "index_dir": (
        "--index",
        "folder of the digest index, which is made if it does not exist",
    ),
    "tokenizer_dir": (
        "--tokenizers",
        "folder of the vocabulary files; default: TOKENIZER_DIR",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write and preview its result."""
    parser = argparse.ArgumentParser(prog="loadloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    ):
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument("result", help="new folder for the returned table")
        for parameter in _OPTIONS.keys() & inspect.signature(job).parameters.keys():
            command.add_argument(
                _OPTIONS[parameter][0], dest=parameter, help=_OPTIONS[parameter][1]
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    spark = build_session()
    write_table(result := job(spark, **options), result_path)
    read_table(spark, result_path, result.schema).show()


if __name__ == "__main__":
    main()

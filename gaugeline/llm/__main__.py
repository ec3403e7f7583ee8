"""Run one corpus query: ``python -m gaugeline.llm <query> --data-dir ... --output ...``."""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.errors import AnalysisException

from gaugeline.llm import queries
from gaugeline.runtime import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="gaugeline.llm")
    commands = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            command = commands.add_parser(name.replace("_", "-"), help=query.__doc__)
            command.add_argument(
                "--data-dir", required=True, help="a folder of <table>.parquet"
            )
            command.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            command.set_defaults(query=query)
    args = parser.parse_args()
    try:
        args.query(build_session(), args.data_dir).write.parquet(args.output)
    except AnalysisException as error:
        sys.exit(str(error))


if __name__ == "__main__":
    main()

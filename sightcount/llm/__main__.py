"""Command-line interface: ``python -m sightcount.llm <query> DATA RESULT``."""

from __future__ import annotations

import argparse

from sightcount.llm.queries import QUERIES
from sightcount.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="sightcount.llm", description="Apply a corpus operator."
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in QUERIES:
        command = subparsers.add_parser(query.__name__, help=query.__doc__)
        command.add_argument("data", help="the folder of the corpus tables")
        command.add_argument("result", help="a new folder for the result")
        command.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(args.query.__name__), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()

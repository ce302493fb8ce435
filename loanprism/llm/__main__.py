"""Run a predefined corpus query from the command line, directly or through ``spark-submit``."""

import argparse
from collections.abc import Sequence

from loanprism.llm.queries import QUERIES
from loanprism.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="loanprism.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "tables",
            help="a folder with documents.parquet, labels.parquet and pages.parquet",
        )
        subparser.add_argument(
            "output", help="a new folder for the resulting Parquet rows"
        )
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Apply one corpus operator to its table in a data folder, and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from panelmart.llm import queries
from panelmart.session import get_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getmodule(query) is queries
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m panelmart.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_folder")
        subparser.add_argument("output_folder", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    args.query(get_session("corpus"), args.data_folder).write.parquet(
        args.output_folder
    )


if __name__ == "__main__":
    main()

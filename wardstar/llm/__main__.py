"""Run one corpus query and write its result: `python -m wardstar.llm NAME DATA OUTPUT`."""

import argparse
from collections.abc import Sequence
from inspect import getmembers, isfunction, signature

from wardstar.llm import queries
from wardstar.session import open_session

QUERIES = {
    name: function
    for name, function in getmembers(queries, isfunction)
    if "data_dir" in signature(function).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the query's rows to `OUTPUT/result`, and any archive or token files beside them."""
    parser = argparse.ArgumentParser(prog="wardstar.llm", description=main.__doc__)
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of %(choices)s"
    )
    parser.add_argument("data", help="the folder with the corpus tables")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    query = QUERIES[args.name]
    more = [args.output] if "output" in signature(query).parameters else []
    query(open_session(), args.data, *more).write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()

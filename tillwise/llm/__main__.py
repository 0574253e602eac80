"""Run one corpus query over a folder of tables, and show or store its result."""

import argparse
import inspect
from collections.abc import Sequence

from tillwise.llm import queries
from tillwise.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m tillwise.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:27} {inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "tables", help="the folder that holds documents, pages or embeddings"
    )
    parser.add_argument("name", choices=QUERIES, metavar="name")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit has not set one"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="a new path for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](build_session(args.master), args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()

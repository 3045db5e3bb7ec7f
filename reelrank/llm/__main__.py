"""Command-line interface: `python -m reelrank.llm QUERY --data DIR --out DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from reelrank.llm import queries
from reelrank.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and "data_dir" in inspect.signature(function).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    query_help = "".join(
        f"\n  {name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="reelrank.llm",
        epilog=f"queries:{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--out", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](
        build_session(f"reelrank {args.query}"), args.data
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()

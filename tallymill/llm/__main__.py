"""Run a corpus query from the command line, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymill.llm import queries
from tallymill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = queries.available_queries()
    parser = argparse.ArgumentParser(
        prog="tallymill.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="name")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

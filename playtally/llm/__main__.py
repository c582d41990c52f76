"""Run a corpus query on a data directory: ``python -m playtally.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from playtally.llm.queries import QUERIES
from playtally.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` and write the result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        "playtally.llm", description="Corpus queries on Spark."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="the folder with documents, pages and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = get_or_create_session(f"playtally.llm {args.query}")
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

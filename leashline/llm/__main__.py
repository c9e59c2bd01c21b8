"""Run one corpus query on a folder of tables and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from leashline.llm import queries
from leashline.session import get_session
from leashline.sources.formats import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in queries.ALL_QUERIES}
    parser = argparse.ArgumentParser(prog="leashline.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the tables documents, labels and pages",
    )
    parser.add_argument(
        "--output", required=True, help="the result goes to OUTPUT/NAME"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.name](get_session(args.master), args.input)
    write_parquet(result_df, f"{args.output}/{args.name}").show(truncate=40)


if __name__ == "__main__":
    main()

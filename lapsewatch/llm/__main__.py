"""Run one corpus query over a data folder, and write its result to a new Parquet folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lapsewatch.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="python -m lapsewatch.llm", description=__doc__
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="one of: %(choices)s"
    )
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument(
        "output", help="folder for the result, which must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

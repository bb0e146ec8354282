"""Run a ready-made corpus query over a data folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from vacantia.llm import queries
from vacantia.queries.catalog import get_module_queries
from vacantia.runtime.scratch import releasing_scratch
from vacantia.runtime.session import build_session


@releasing_scratch()
def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query and write the result as Parquet, creating a Spark session if none is given."""
    queries_by_name = get_module_queries(queries)
    parser = ArgumentParser(prog="python -m vacantia.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="the folder of the <name>.parquet inputs"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    session = spark or build_session(f"vacantia-{args.query}")
    queries_by_name[args.query](session, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

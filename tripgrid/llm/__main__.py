"""Run a corpus query on a directory of datasets and write the full result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripgrid.llm import queries
from tripgrid.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.toxicity_scores,
        queries.secret_spans,
        queries.token_counts,
        queries.benchmark_leaks,
        queries.packing_plan,
        queries.embedding_duplicates,
        queries.text_duplicates,
        queries.personal_data_spans,
        queries.language_predictions,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="tripgrid.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder of the corpus datasets")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

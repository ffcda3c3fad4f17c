"""Run a corpus operator on the tables in a data directory and write the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lapledger.llm import queries
from lapledger.runtime import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.formatted_chats,
        queries.quality_verdicts,
        queries.near_copy_groups,
        queries.benchmark_contamination,
        queries.secret_findings,
        queries.file_licenses,
        queries.language_model_scores,
        queries.packed_sequences,
        queries.shuffled_shards,
    )
}
TOKEN_FILES = "token_files"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser("python -m lapledger.llm", description=__doc__)
    parser.add_argument("job", choices=[*QUERIES, TOKEN_FILES])
    parser.add_argument(
        "data_dir", help="the folder with one <table>.parquet per table"
    )
    parser.add_argument("output", help="a new Parquet folder")
    options = parser.parse_args(argv)
    spark = spark or build_session()
    if options.job == TOKEN_FILES:
        queries.token_file_contents(spark, options.data_dir, options.output)
    else:
        QUERIES[options.job](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()

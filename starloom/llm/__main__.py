"""Run one corpus query over a folder of Parquet tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from starloom.llm import queries
from starloom.session import build_session
from starloom.storage.scratch import scratch_scope

COMMANDS = (
    queries.language_id,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.license_findings,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.source_mix,
    queries.token_counts,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "tables", help="folder with <table>.parquet for each input"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Command-line entry point: ``python -m casewatch.llm <query> DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from casewatch.llm import queries
from casewatch.session import build_session

_QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.near_duplicate_classes,
    queries.passage_dedup,
    queries.token_counts,
    queries.source_mixture,
    queries.packed_sequences,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query over a data folder and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="casewatch.llm")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(args.local), args.data_dir)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()

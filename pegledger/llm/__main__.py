"""CLI entry point: `python -m pegledger.llm REPORT --corpus FOLDER --into LOCATION`."""

import argparse
from collections.abc import Sequence

from pegledger.llm import queries
from pegledger.session import build_session

REPORTS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.license_findings,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.mixture_shares,
    queries.document_shards,
    queries.document_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report on a corpus and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="pegledger.llm", description="Reports on a text corpus"
    )
    commands = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        summary = report.__doc__.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(report.__name__, help=summary)
        command.add_argument(
            "--corpus", required=True, help="folder of the corpus tables"
        )
        command.add_argument(
            "--into", required=True, help="a new location for the report"
        )
        command.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.corpus).write.parquet(args.into)


if __name__ == "__main__":
    main()

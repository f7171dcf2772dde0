"""Run one corpus operator, with its production parameters, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from cliptrail.llm import queries
from cliptrail.session import build_session

COMMANDS = {
    "languages": queries.document_languages,
    "urls": queries.url_verdicts,
    "repeats": queries.repeated_passages,
    "tokens": queries.token_ids,
    "near-copies": queries.near_copy_classes,
    "quality": queries.quality_verdicts,
    "licenses": queries.license_mentions,
    "contamination": queries.benchmark_overlap,
    "scores": queries.language_model_scores,
    "archive": queries.archived_pages,
    "toxicity": queries.toxicity_scores,
    "search": queries.best_documents,
    "spelling": queries.spelling_variants,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m cliptrail.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--tables", required=True, help="a folder of NAME.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
    args = parser.parse_args(argv)
    COMMANDS[args.command](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""CLI entry point: ``python -m plaudit.llm <query> --input tables/ --output result/``."""

import argparse
from collections.abc import Sequence

from plaudit.llm import queries
from plaudit.session import build_session

COMMANDS = (
    queries.packed_pieces,
    queries.license_labels,
    queries.archived_pages,
    queries.simhash_groups,
    queries.quantised_neighbours,
    queries.url_verdicts,
    queries.embedding_groups,
    queries.texts_without_boilerplate,
    queries.encoded_documents,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="plaudit.llm", description="Prepare training data for language models."
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in COMMANDS:
        command = subparsers.add_parser(query.__name__, help=query.__doc__)
        command.set_defaults(query=query)
        command.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    options = parser.parse_args(argv)
    options.query(build_session(), options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()

"""Run a corpus query on a folder of Parquet tables and save the result. See ``python -m flickfactor.llm --help``."""

import argparse
from collections.abc import Sequence

from flickfactor.llm import queries
from flickfactor.session import open_session
from flickfactor.sources.tables import write_table

COMMANDS = {
    "embedding-duplicates": queries.embedding_near_duplicates,
    "pack": queries.packed_sequences,
    "simhash-duplicates": queries.simhash_near_duplicates,
    "line-quality": queries.line_quality_scores,
    "urls": queries.url_verdicts,
    "toxicity": queries.toxicity_scores,
    "chats": queries.formatted_conversations,
    "segmentations": queries.sampled_segmentations,
    "quality-rules": queries.quality_rule_verdicts,
    "likelihood": queries.language_model_scores,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="python -m flickfactor.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder that holds the input tables as Parquet",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder in which the result gets a folder of its own",
        )
    args = parser.parse_args(argv)
    result = COMMANDS[args.command](
        open_session(f"flickfactor {args.command}"), args.data
    )
    write_table(result, args.output, args.command)


if __name__ == "__main__":
    main()

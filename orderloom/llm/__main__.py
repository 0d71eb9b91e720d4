"""CLI entry point for ``python -m orderloom.llm``, with one command per corpus operator."""

import sys

from orderloom import cli
from orderloom.llm import commands

PARSER = cli.build_parser(
    "orderloom.llm",
    "Training data for language models on Spark.",
    commands,
    query_modules=(),
)

if __name__ == "__main__":
    sys.exit(cli.main(parser=PARSER))

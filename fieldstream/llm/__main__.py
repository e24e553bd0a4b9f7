"""Run one corpus operator on a full table: `python -m fieldstream.llm <query> <data folder>`."""

import argparse
from collections.abc import Sequence

from fieldstream.cli import add_commands, get_public_functions, run_command
from fieldstream.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldstream.llm")
    add_commands(parser, get_public_functions(queries), "data_dir")
    run_command(parser.parse_args(argv))


if __name__ == "__main__":
    main()

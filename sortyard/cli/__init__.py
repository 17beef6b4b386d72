"""Publish customer records, validate them against a city list and route them with Spark."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from sortyard.cli import reports, routing, upkeep
from sortyard.cli.options import Command

COMMANDS = [
    member
    for module in (routing, upkeep, reports)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default the process arguments) and run the selected command."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sortyard").setLevel(logging.INFO)
    args.run(args)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sortyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(run=command.run)
        for add_option in command.options:
            add_option(subparser)
    return parser

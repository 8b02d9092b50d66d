"""Command-line interface. Each command is a function in :mod:`.commands` whose parameters map to :mod:`.options`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from paperloom.cli.commands import COMMANDS
from paperloom.cli.options import OPTIONS
from paperloom.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paperloom", description="Text blocks, entities and sentiment on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in inspect.signature(command).parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            option = OPTIONS[parameter.name]
            if parameter.default is False:
                subparser.add_argument(flag, help=option.help, action="store_true")
            else:
                subparser.add_argument(
                    flag,
                    help=option.help,
                    required=parameter.default is parameter.empty,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Arguments are parsed before Spark starts."""
    args = vars(build_parser().parse_args(argv))
    command = COMMANDS[args.pop("command")]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("paperloom").setLevel(logging.INFO)
    spark = build_session()
    command(
        **{
            name: OPTIONS[name].read(spark, value)
            for name, value in args.items()
            if value is not None
        }
    )

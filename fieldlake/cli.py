"""Command-line interface: ``python -m fieldlake COMMAND --data FOLDER ...``.

Each registered function in :mod:`fieldlake.commands` is a command, with its parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from fieldlake.commands import COMMANDS, Landing
from fieldlake.session import build_session


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    hint = parameter.annotation
    is_required = parameter.default is parameter.empty
    kwargs = {"required": True} if is_required else {"default": argparse.SUPPRESS}
    if hint is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(hint) is Sequence:
        parser.add_argument(flag, nargs="+", **kwargs)
    elif get_origin(hint) is Literal:
        parser.add_argument(flag, choices=get_args(hint), **kwargs)
    else:
        arg_type = (get_args(hint) or [hint])[0]
        parser.add_argument(
            flag, type=date.fromisoformat if arg_type is date else arg_type, **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "fieldlake", description="Run one job of the data service."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(command=command)
        subparser.add_argument("--data", help="the folder of landed Parquet tables")
        subparser.add_argument(
            "--files", help="a folder tree to read in place of stored_files"
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If the job rejects its arguments, print the error and exit with status 2."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fieldlake").setLevel(logging.INFO)
    spark = build_session(f"fieldlake {command.__name__}")
    try:
        command(Landing(spark, options.pop("data"), options.pop("files")), **options)
    except ValueError as error:
        parser.error(str(error))

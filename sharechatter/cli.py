"""Command-line interface. Each function in ``commands`` becomes a subcommand, with its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import NoneType

from sharechatter import commands
from sharechatter.session import build_session

_HELP = {
    "store": "folder of the store",
    "warehouse": "folder of the catalog tables",
    "journal": "folder of logs: your client's answers, what each search found, and what was set aside",
    "database": "name of their database in the catalog",
    "buckets": "buckets per table, fixed at creation (default: 64)",
    "by_day": "partition the posts by day, so that purges and erasures rewrite less",
    "files_per_bucket": "rewrite the tables or days that have more files than this in a bucket",
    "ids": "ids separated by commas, or the path of text files with one id per line",
    "listing": "CSV export of the exchange's listing, with its header",
    "tickers": "ticker file (default: the one in the store)",
    "feed": "folder of delivered post payloads",
    "responses": "folder of delivered scoring answers",
    "archive": "folder of JSON Lines files",
    "notices": "folder of Parquet files, each with the round_no of completed rounds",
    "file_format": "format of the files",
    "cap": "newest posts kept per term and round; 0 keeps all",
    "lang": "language of the posts to keep; 'any' keeps all",
    "continuous": "keep polling instead of stopping when the backlog is drained",
    "every": "interval between polls when continuous",
    "files_per_batch": "take a long backlog in batches of this many files, oldest first",
    "budget": "accounts per run; 0 takes all pending ones",
    "seed": "makes the draw repeatable",
    "fetcher": "module:function that takes a term and returns or yields its payloads, as dicts or JSON",
    "scorer": "module:function that takes a user id and returns its scores as a dict",
    "retry_on": "module:class of the client's errors that are worth another try",
    "max_tries": "calls per term before giving up on it",
    "delay": "seconds between tries",
    "concurrency": "most calls in flight at once",
    "quota": "most calls of all tasks together, as CALLS/SECONDS",
    "until_round": "make all unfinished rounds up to this one at once; the fetcher also gets the round number",
    "lexicon": "CSV file with a header and the columns word and weight, for daily_sentiment",
    "max_length": "longest allowed text value; 0 switches the check off",
    "posts": "existing Parquet posts to start from; read in place",
    "accounts": "existing Parquet accounts to start from; read in place",
    "one_per_company": "keep only each company's first ordinary share",
    "dump": "folder of the dump, or of an export made by export-legacy",
    "zone": "time zone of the older data's scan times, such as Australia/Sydney",
    "prices": "Parquet files of daily closing prices and volumes, for the market studies",
    "since": "first day to summarise again, as YYYY-MM-DD (default: every day)",
    "account": "user id to look up",
    "output": "folder to write to",
    "data_dir": "folder of <table>.parquet inputs",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, logging progress to stderr."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sharechatter").setLevel(logging.INFO)
    command = arguments.pop("command")
    master = arguments.pop("master")
    try:
        command(build_session(master, dict(arguments.pop("conf"))), **arguments)
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="sharechatter", description=commands.__doc__)
    parser.add_argument("--master", help="Spark master, if not run under spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        default=[],
        metavar="NAME=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            command,
        )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    """Add the command's parameters to the parser: positional arguments if they have no default, options otherwise."""
    parser.set_defaults(command=command)
    hints = typing.get_type_hints(command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        help_text = _HELP.get(name, "")
        if parameter.default is parameter.empty:
            parser.add_argument(
                name, help=help_text, **_get_argument_options(hints[name])
            )
        elif hints[name] is bool:
            parser.add_argument(option, action="store_true", help=help_text)
        else:
            full_help = (
                help_text
                if parameter.default is None
                else f"{help_text} (default: %(default)s)"
            )
            parser.add_argument(
                option,
                default=parameter.default,
                help=full_help,
                **_get_argument_options(hints[name]),
            )


def _get_argument_options(hint: object) -> dict[str, object]:
    type_args = typing.get_args(hint)
    if typing.get_origin(hint) is typing.Literal:
        return {"choices": type_args}
    return {"type": next((arg for arg in type_args if arg is not NoneType), hint)}

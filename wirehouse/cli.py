"""Command-line interface: `python -m wirehouse --settings FILE COMMAND ...`."""

import inspect
import logging
import signal
from argparse import ArgumentParser
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from wirehouse import scratch
from wirehouse.functions.times import as_utc, utc_now
from wirehouse.service import Service
from wirehouse.session import build_session
from wirehouse.settings import Settings

MAX_DISPLAY_ROWS = 100
INTERRUPTED_EXIT_CODE = 130


def iso_time(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp argument, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def _add_arguments(subparser: ArgumentParser, method: Callable) -> None:
    _self, *parameters = inspect.signature(method).parameters.values()
    for parameter in parameters:
        arg_type = {datetime: iso_time, int: int}.get(parameter.annotation, str)
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=arg_type)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, type=arg_type, default=parameter.default)


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand for each public method of `Service`."""
    parser = ArgumentParser(
        prog="wirehouse", description="Run a job of a news article store."
    )
    parser.add_argument(
        "--settings", required=True, help="the store's TOML settings file"
    )
    parser.add_argument("--now", type=iso_time, help="run as of this ISO 8601 time")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Service).items():
        if (
            inspect.isfunction(method)
            and name == method.__name__
            and not name.startswith("_")
        ):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            subparser.set_defaults(method=method)
            _add_arguments(subparser, method)
    return parser


@contextmanager
def _graceful_shutdown() -> Iterator[None]:
    """Handle SIGINT and SIGTERM as `KeyboardInterrupt` without cancelling in-flight writes."""
    shutdown_signals = signal.SIGINT, signal.SIGTERM
    previous_handlers = {
        signum: signal.signal(signum, signal.default_int_handler)
        for signum in shutdown_signals
    }
    try:
        yield
    except KeyboardInterrupt:
        raise SystemExit(INTERRUPTED_EXIT_CODE) from None
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so the process exits with a non-zero status."""
    arguments = vars(build_parser().parse_args(argv))
    method, now, output_path = (
        arguments.pop(name) for name in ("method", "now", "output")
    )
    settings = Settings.load(arguments.pop("settings"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wirehouse").setLevel(logging.INFO)
    service = Service(
        build_session(settings.spark), settings, (lambda: now) if now else utc_now
    )
    with _graceful_shutdown(), scratch.scope():
        result_df = method(service, **arguments)
        if result_df is not None and output_path:
            result_df.write.parquet(output_path)
        elif result_df is not None:
            result_df.show(MAX_DISPLAY_ROWS, truncate=False)

"""The command line: ``python -m labeltrail JOB SOURCE``, with an option for each of the job's parameters."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from labeltrail.learning import jobs as learning
from labeltrail.plans import (
    estimates,
    exports,
    histories,
    labels,
    links,
    models,
    networks,
    quality,
    reconciliation,
    refresh,
    value,
)
from labeltrail.session import build_session
from labeltrail.sources.scratch import discarding_scratch
from labeltrail.streaming import jobs as streams

_MODULES = (
    models,
    histories,
    links,
    reconciliation,
    refresh,
    quality,
    value,
    labels,
    networks,
    estimates,
    streams,
    learning,
)

# Every public function of those modules is a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# The command line also offers the jobs that need two sources.
COMMANDS = JOBS | {
    job.__name__: job for job in (exports.export_changes, exports.correction_impact)
}


def _get_source_params(job: Callable[..., DataFrame]) -> list[str]:
    """The parameters after the session that have no default."""
    return [
        name
        for name in inspect.signature(job).parameters
        if name not in _get_default_params(job)
    ][1:]


def _get_default_params(job: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _infer_arg_type(example: object) -> Callable[[str], object]:
    if isinstance(example, date):
        return type(example).fromisoformat
    return str if example is None else type(example)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add the option, or for a group of parameters the options, that the default's type calls for."""
    if dataclasses.is_dataclass(default):
        for field, field_default in dataclasses.asdict(default).items():
            _add_option(parser, f"{name}_{field}", field_default)
        return
    if isinstance(default, bool):
        kind = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kind = {"nargs": "+", "type": _infer_arg_type(default[0])}
    else:
        kind = {"type": _infer_arg_type(default)}
    shown = " ".join(map(str, default)) if isinstance(default, tuple) else default
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=f"default: {shown}", **kind
    )


def _get_option_value(
    arguments: argparse.Namespace, name: str, default: object
) -> object:
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{
                field: getattr(arguments, f"{name}_{field}")
                for field in dataclasses.asdict(default)
            }
        )
    return getattr(arguments, name)


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = COMMANDS,
) -> argparse.ArgumentParser:
    """A parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="labeltrail", description="Rebuild and analyse transaction label history."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        purpose = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=purpose.splitlines()[0].replace("%", "%%"), description=purpose
        )
        for source in _get_source_params(job):
            command.add_argument(
                source, help="a folder of <table>.parquet, or catalog:<namespace>"
            )
        command.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, a preview",
        )
        for option, default in _get_default_params(job).items():
            _add_option(command, option, default)
    return parser


@discarding_scratch()
def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = COMMANDS,
) -> None:
    """Run one job."""
    arguments = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("labeltrail").setLevel(logging.INFO)
    job = jobs[arguments.job]
    options = {
        name: _get_option_value(arguments, name, default)
        for name, default in _get_default_params(job).items()
    }
    result = job(
        build_session(),
        *(getattr(arguments, source) for source in _get_source_params(job)),
        **options,
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=44)

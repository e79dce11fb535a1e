"""Command-line interface: ``zonecast JOB DATA_DIR [options]`` and ``zonecast promote OUTPUT_DIR VERSION``."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from zonecast import plans
from zonecast.errors import MissingInputError
from zonecast.session import get_session, local_session
from zonecast.settings import Settings
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.workspace import Workspace

Job = Callable[..., DataFrame]

_PARSERS = {
    int: int,
    str: str,
    datetime: datetime.fromisoformat,
    Settings: lambda path: Settings.from_toml(Path(path).read_text()),
}


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions in ``zonecast.plans`` that require only ``spark`` and ``data_dir``."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "zonecast.plans.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _is_job(function)
    }


def _make_converter(arg_type: type) -> Callable[[str], object]:
    def convert(text: str) -> object:
        try:
            return _PARSERS[arg_type](text)
        except (OSError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return convert


def _add_options(command: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each of the job's keyword-only parameters."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if arg_type is bool:
            command.add_argument(flag, action="store_true")
        else:
            hint = (
                "a TOML file that overrides the default settings"
                if arg_type is Settings
                else "default: %(default)s"
            )
            command.add_argument(
                flag,
                type=_make_converter(arg_type),
                default=parameter.default,
                help=hint,
            )


def _run_job(
    job: Job, spark: SparkSession, data_dir: str, output: str | None, **options: object
) -> DataFrame:
    """Run a job. If it does not write its own tables, save its result under the job name in ``output``, if given."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output, **options)
    result = job(spark, data_dir, **options)
    return Workspace(spark, output).write(job.__name__, result) if output else result


def _promote(
    spark: SparkSession, output_dir: str, version: str, reason: str
) -> DataFrame:
    """Make a registered version the sole champion, skipping the promotion gate. Use an archived one to roll back."""
    registry = ModelRegistry(Workspace(spark, output_dir))
    registry.promote(version, reason)
    return registry.write_lineage()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="zonecast", description="Demand forecasting and model monitoring on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)

    def add_command(
        name: str, help_text: str, handler: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=help_text.splitlines()[0].replace("%", "%%"),
            description=help_text,
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        command.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, sized for small tables",
        )
        return command

    for name, job in discover_jobs().items():
        command = add_command(name, inspect.getdoc(job), partial(_run_job, job))
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--output", help="the folder for the job's tables, models and checkpoints"
        )
        _add_options(command, job)

    command = add_command("promote", inspect.getdoc(_promote), _promote)
    command.add_argument(
        "output_dir", help="the folder that holds the models and their registry"
    )
    command.add_argument("version", help="the version that is to serve")
    command.add_argument(
        "--reason", default="promoted by hand", help="what the lineage says about it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    handler, cores, num_rows = (options.pop(name) for name in ("run", "local", "show"))
    try:
        result = handler(local_session(cores) if cores else get_session(), **options)
    except MissingInputError as error:
        print(f"zonecast: {error}", file=sys.stderr)
        return 1
    result.show(num_rows, truncate=40)
    return 0

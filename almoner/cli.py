"""Command-line interface: ``python -m almoner JOB DATA_DIR [options]``.

Every job is a subcommand, and its keyword arguments are that subcommand's options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from almoner.catalog import Field, parse_fields
from almoner.errors import AlmonerError
from almoner.plans import (
    audits,
    classification,
    datasets,
    documents,
    embeddings,
    evaluation,
    exchange,
    exploration,
    features,
    index,
    ingest,
    language,
    networks,
    packing,
    panel,
    regression,
    serving,
    text,
    trees,
)
from almoner.reporting import log
from almoner.session import start_session
from almoner.streaming import ingest as streamed_ingest
from almoner.streaming import panel as streamed_panel
from almoner.streaming import scoring as streamed_scoring

_JOB_MODULES = (
    packing,
    index,
    documents,
    ingest,
    exchange,
    audits,
    panel,
    exploration,
    features,
    datasets,
    text,
    language,
    embeddings,
    regression,
    classification,
    networks,
    trees,
    serving,
    evaluation,
    streamed_ingest,
    streamed_panel,
    streamed_scoring,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="almoner", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder to read")
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result as new Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                option, default=parameter.default, **_get_argument_options(parameter)
            )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if annotation == Sequence[Field]:
        return {
            "type": _read_dictionary,
            "metavar": "CSV",
            "help": "a field dictionary",
        }
    if annotation == Sequence[str]:
        return {"nargs": "+", "help": "default: %(default)s"}
    return {
        "type": (get_args(annotation) or [annotation])[0],
        "help": "default: %(default)s",
    }


def _read_dictionary(path: str) -> Sequence[Field]:
    return parse_fields(Path(path).read_text("utf-8").splitlines())


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run one job, and show or save its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = job(start_session(), **options)
    except AlmonerError as error:
        log.error("%s", error)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
    return 0

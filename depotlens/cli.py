"""CLI entry point: ``python -m depotlens JOB --source FOLDER [--output FOLDER] [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from depotlens import plans, streaming
from depotlens.embedding.sentence_model import ModelRegistry
from depotlens.session import build_session
from depotlens.sources.stored import open_tables
from depotlens.sources.workspace import delete_intermediates
from depotlens.streaming.runner import Pace

JobRegistry = dict[str, Callable[..., DataFrame]]

# Option parsers, keyed by the job parameter's type annotation.
_PARSERS = {"str": str, "int": int, "float": float, "date": date.fromisoformat}


def get_jobs() -> JobRegistry:
    """Return all batch and streaming jobs by name, discovered from each module's ``__all__``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            jobs |= {
                name: getattr(module, name) for name in getattr(module, "__all__", ())
            }
    return jobs


def main(
    arguments: Sequence[str] | None = None, offered: JobRegistry | None = None
) -> None:
    options = vars(_build_parser(offered or get_jobs()).parse_args(arguments))
    job = options.pop("job")
    source = options.pop("source")
    output_path = options.pop("save_to", None)
    num_rows = options.pop("rows", 20)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("depotlens").setLevel(logging.INFO)
    spark = build_session(f"depotlens {job.__name__}")
    if options.pop("loaded", False):
        source = open_tables(spark, source)
    if "model" in options:
        registry_path, model_name = options.pop("model")
        options["encoder"] = ModelRegistry(spark, registry_path).encoder(model_name)
    if "every" in options:
        options["pace"] = Pace(interval=options.pop("every"))
    try:
        result_df = job(spark, source, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(num_rows, truncate=60)
    finally:
        delete_intermediates(spark)


def _build_parser(offered: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("depotlens", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(offered.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    add = subparser.add_argument
    parameters = inspect.signature(job).parameters
    add("--source", required=True, metavar="FOLDER", help="where the feeds are")
    add(
        "--save-to",
        metavar="FOLDER",
        help="write the result to this new folder, not the screen",
    )
    add("--rows", type=int, help="how many rows to show (default: 20)")
    if "pace" in parameters:
        add(
            "--every",
            metavar="INTERVAL",
            help='keep running, and look for files every "1 minute"',
        )
    else:
        add(
            "--loaded",
            action="store_true",
            help="the source is the output folder of a load",
        )
    if "encoder" in parameters:
        add(
            "--model",
            nargs=2,
            metavar=("REGISTRY", "NAME"),
            help="embed with a sentence model",
        )
    for name, parameter in list(parameters.items())[2:]:
        option = f"--{name.replace('_', '-')}"
        if parameter.annotation == "bool":
            add(option, action="store_true")
        elif parse := _PARSERS.get(parameter.annotation.removesuffix(" | None")):
            required = parameter.default is parameter.empty
            help_text = None if required else f"default: {parameter.default}"
            add(option, type=parse, required=required, help=help_text)

"""Run one job over a data folder."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from metriclode.operators.inference import ModelClient
from metriclode.plans import (
    answer_audits,
    archive,
    batches,
    catalog,
    extraction,
    governance,
    learning,
    mining,
    relations,
    steps,
    streams,
    usage,
)
from metriclode.session import build_session
from metriclode.settings import Settings

_JOB_MODULES = (
    extraction,
    archive,
    mining,
    batches,
    catalog,
    answer_audits,
    governance,
    usage,
    relations,
    learning,
    streams,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and not name.startswith("_")
    and job.__annotations__["return"] == "DataFrame"
}


def _read_settings(path: str) -> Settings:
    values = json.loads(Path(path).read_text(encoding="utf-8"))
    if "as_of" in values:
        values["as_of"] = date.fromisoformat(values["as_of"])
    return Settings(**values)


def _model_client(factory: str) -> ModelClient:
    return ModelClient(pkgutil.resolve_name(factory))


def _repeating(interval: str) -> streams.Feed:
    return streams.Feed(every=interval)


# Maps job parameters to CLI flags. Each job exposes only the flags matching its signature.
_OPTIONS = {
    "output_dir": (
        "--output-dir",
        {"help": "where the job saves its tables and its progress"},
    ),
    "settings": (
        "--settings",
        {"type": _read_settings, "help": "a JSON file of Settings fields"},
    ),
    "run_id": (
        "--run-id",
        {"help": "name of the run; by default an unfinished one is resumed"},
    ),
    "catalog_dir": (
        "--catalog-dir",
        {"help": "the output folder of the earlier stages"},
    ),
    "table_prefix": (
        "--table-prefix",
        {"help": "start of the tables' names, such as 'audit.'"},
    ),
    "buckets": (
        "--buckets",
        {"type": int, "help": "how many buckets the stored table has"},
    ),
    "emails": (
        "--owners",
        {"nargs": "*", "help": "owners' addresses, in place of owner_list"},
    ),
    "sql_file": ("--sql-file", {"help": "a SQL template of your own"}),
    "max_items": ("--max-items", {"type": int, "help": "most metrics in one request"}),
    "feed": (
        "--every",
        {"type": _repeating, "help": "keep running, such as every '5 minutes'"},
    ),
    "client": (
        "--model",
        {"type": _model_client, "required": True, "help": "package.module:make_model"},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="metriclode", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", help="a new folder for the result, which is otherwise shown"
        )
        parameters = inspect.signature(job).parameters
        if "settings" in parameters:
            subparser.add_argument(
                "--as-of", type=date.fromisoformat, help="default: today in UTC"
            )
        for parameter in parameters:
            if parameter in _OPTIONS:
                flag, kwargs = _OPTIONS[parameter]
                subparser.add_argument(
                    flag, dest=parameter, default=argparse.SUPPRESS, **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the selected job, and show or save its result."""
    args = vars(_build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    output_path = args.pop("save")
    if "as_of" in args:
        settings = args.get("settings", Settings())
        args["settings"] = replace(settings, as_of=args.pop("as_of") or settings.as_of)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("metriclode").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)

"""Run any job by name: `python -m threadtide JOB DATA_DIR [option=value ...]`."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from threadtide import plans, streaming
from threadtide.plans.corpus import Corpus
from threadtide.session import session_builder, configure_shuffle_partitions

Job = Callable[..., DataFrame]


def find_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the public functions defined in `modules` whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_all_jobs() -> dict[str, Job]:
    return find_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def _get_option_defaults(job: Callable) -> dict[str, object]:
    """Return the job's options and their defaults. Jobs that accept `**options` forward them to `Corpus`."""
    defaults = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.VAR_KEYWORD:
            defaults |= _get_option_defaults(Corpus)
        elif parameter.default is not parameter.empty:
            defaults[name] = parameter.default
    return defaults


def _value(text: str, default: object) -> object:
    """Parse an option as JSON or plain text. For a dataclass default, a JSON object overrides only the given fields."""
    if isinstance(default, str):
        return text
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return text
    return (
        dataclasses.replace(default, **value)
        if dataclasses.is_dataclass(default)
        else value
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threadtide")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        options_help = "\n".join(
            f"  {option}={default}"
            for option, default in _get_option_defaults(job).items()
        )
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            usage="%(prog)s data_dir [option=value ...] [--save PATH]",
            epilog=f"job options, as JSON or plain text, and their defaults:\n{options_help}",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument("data_dir", help="folder that holds the input tables")
        job_parser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or discover_all_jobs()
    parser = _build_parser(jobs)
    args, option_args = parser.parse_known_args(argv)
    job = jobs[args.job]
    defaults, options = _get_option_defaults(job), {}
    for option_arg in option_args:
        name, separator, text = option_arg.partition("=")
        if not separator or name not in defaults:
            parser.error(
                f"{option_arg!r} is not option=value with one of: {', '.join(defaults)}"
            )
        options[name] = _value(text, defaults[name])

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("threadtide").setLevel(logging.INFO)
    spark = session_builder(args.job).getOrCreate()
    configure_shuffle_partitions(spark, args.data_dir)
    result_df = job(spark, args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)

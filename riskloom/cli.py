"""Command-line interface: one subcommand per job, with its keyword-only arguments as options."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame

from riskloom import plans, streaming
from riskloom.runtime import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

OPTION_HELP = {
    "alert_threshold": "the share of drifted fields above which the alert fires",
    "applicants": "about how many applicants to explain",
    "bins": "bins per histogram",
    "colsample": "the share of inputs drawn for each tree",
    "deviation": "the deviation of a shift, in units of the input's scale",
    "every": "keep running with this trigger interval, such as '1 minute'",
    "files_per_batch": "the most files of a table in one micro-batch",
    "folds": "the number of folds",
    "history_dir": "the folder with the applications to merge into, if not the data folder",
    "inject": "whether to shift the resampled rows",
    "learning_rate": "the share of each tree's step that is taken",
    "max_bins": "the most bins of a numeric feature in boosting",
    "max_depth": "the most levels of a tree",
    "max_levels": "fail if a model would get more levels than this",
    "mean": "the mean shift, in units of the input's scale",
    "min_child_weight": "the least sum of Hessians in a leaf",
    "min_level_rows": "levels with fewer training rows get no indicator",
    "model_name": "the registered model whose latest version is used",
    "n_estimators": "the number of trees",
    "output_dir": "where to store the outputs, if not in a new folder below spark.checkpoint.dir",
    "reg_alpha": "the L1 penalty on leaf values",
    "reg_lambda": "the L2 penalty on leaf values",
    "registry_dir": "the folder with the registry, if not the data folder",
    "resamples": "the number of bootstrap resamples",
    "seed": "the seed of all draws",
    "size": "the number of draws, if not as many as there are rows",
    "steps": "steps per waterfall",
    "subsample": "the share of rows drawn for each tree",
    "test_share": "the share of rows held out",
    "threshold": "the probability from which an applicant counts as bad",
    "tokenizer_file": "the tokenizer, if not the default one in the folder TOKENIZER_DIR",
    "top": "how many features or fields to list",
    "tracking_dir": "where to log runs and register models",
    "trials": "how many settings to try",
}


def find_jobs() -> Jobs:
    """Discover batch and streaming jobs from each module's ``__all__``, keyed by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", ())
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    """Add a CLI option for a keyword argument, or one option per field for a dataclass."""
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        parser.set_defaults(**{name: default})
        return
    arg_type = (get_args(arg_type) or [arg_type])[0]
    type_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        required=name == "tracking_dir",
        help=OPTION_HELP[name] + ("" if default is None else " (default: %(default)s)"),
        **type_kwargs,
    )


def _collect_option_groups(options: dict) -> dict:
    """Rebuild dataclass arguments from their flattened CLI options."""
    for name, group in list(options.items()):
        if dataclasses.is_dataclass(group):
            overrides = {
                field.name: options.pop(field.name)
                for field in dataclasses.fields(group)
            }
            options[name] = dataclasses.replace(group, **overrides)
    return options


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, defaulting to those from :func:`find_jobs`."""
    parser = argparse.ArgumentParser(
        "riskloom", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in sorted((jobs or find_jobs()).items()):
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=25, help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, save_path, n_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, **_collect_option_groups(options))
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(n_rows, truncate=60)

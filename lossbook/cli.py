"""Run any job from the command line. A job's keyword arguments become its options."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lossbook import (
    attribution,
    audit,
    labels,
    ledger,
    models,
    payments,
    sheets,
    streams,
    study,
    thresholds,
    warehouses,
    watchlists,
    workflows,
)
from lossbook.config import Company, Period, Thresholds
from lossbook.publishing import publish, restore
from lossbook.rulebook import Rulebook
from lossbook.session import build_session
from lossbook.tables import InputRejected, Source

_MODULES = (
    audit,
    payments,
    labels,
    watchlists,
    warehouses,
    ledger,
    attribution,
    sheets,
    workflows,
    study,
    thresholds,
    models,
    streams,
)
# These jobs exit non-zero if any result row has a `problem`, so schedulers treat the run as failed.
_VALIDATED_JOBS = ("validate_extracts", "reissue_review_sheets")


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all exported jobs, keyed by name."""
    return {
        name: getattr(module, name) for module in _MODULES for name in module.__all__
    }


def _period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split(":")))


def _thresholds(text: str) -> Thresholds:
    return Thresholds(*map(int, text.split(":")))


def _settings(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)


def _rulebook(path: str) -> Rulebook:
    return Rulebook.from_settings(_settings(path))


def _company(path: str) -> Company:
    return Company(
        **{
            name: tuple(v) if isinstance(v, list) else v
            for name, v in _settings(path).items()
        }
    )


def _source(text: str) -> Source:
    return _settings(text) if text.endswith(".json") else text


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "DAY"}
_OPTIONS = {
    "period": {"type": _period, "metavar": "START:END"},
    "ranges": {"type": _period, "metavar": "START:END", "nargs": "+"},
    "thresholds": {"type": _thresholds, "metavar": "HIGH:LOW"},
    "stops": {**_DATE_OPTION, "nargs": "+"},
    "company": {"type": _company, "metavar": "JSON_FILE"},
    "warehouses": {
        "type": _settings,
        "metavar": "JSON_FILE",
        "help": "for each perimeter, its tables' catalog names",
    },
    "buckets": {"type": int},
    "strict": {"action": "store_true"},
    "gap": {"type": Decimal},
    "method": {"choices": ["body", "top_run"]},
    "cohort": {
        "metavar": "PATH",
        "help": "cohort files as a sheet job wrote them, for the last study named",
    },
    "dataset": {"metavar": "PATH", "help": "a dataset that an earlier job stored"},
    **dict.fromkeys(("studies", "details", "tables"), {"nargs": "+"}),
    **dict.fromkeys(
        ("as_of", "today", "redo_from", "first_day", "test_from"), _DATE_OPTION
    ),
    **dict.fromkeys(
        ("rulebook", "proposed"), {"type": _rulebook, "metavar": "JSON_FILE"}
    ),
    **dict.fromkeys(
        ("contracts", "limits", "window_weeks"), {"type": int, "nargs": "+"}
    ),
    **dict.fromkeys(
        ("reviewer", "weeks", "months", "top", "limit", "resamples", "files_per_batch"),
        {"type": int},
    ),
    **dict.fromkeys(
        ("perimeter", "prefix", "study", "inbox", "sheets_dir", "files_dir"), {}
    ),
    **dict.fromkeys(
        ("marked_dir", "results_dir", "datasets_dir"),
        {"help": "the --out-dir of the job before"},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lossbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        docstring, parameters = inspect.getdoc(job), inspect.signature(job).parameters
        summary = docstring.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        required_params = {
            name
            for name, parameter in parameters.items()
            if parameter.default is parameter.empty
        }
        job_parser.add_argument(
            "--out-dir",
            required="out_dir" in required_params,
            help="where to store the result",
        )
        if "source" in parameters:
            source_help = "the folder that holds <table>.parquet, or a .json file of each table's name in the catalog"
            job_parser.add_argument(
                "--source", type=_source, default=".", help=source_help
            )
        for option in filter(_OPTIONS.__contains__, parameters):
            job_parser.add_argument(
                "--" + option.replace("_", "-"),
                required=option in required_params,
                **_OPTIONS[option],
            )
    restore_parser = subparsers.add_parser(
        "restore", help="Put back the output that the last run replaced."
    )
    restore_parser.add_argument(
        "path", help="the output's own folder, such as OUT_DIR/audit_extract"
    )
    return parser


def _run_job(
    spark: SparkSession, job: Callable[..., DataFrame], options: dict
) -> DataFrame:
    parameters = inspect.signature(job).parameters
    if "cohort" in options:
        resolved_options = {
            name: parameter.default for name, parameter in parameters.items()
        } | options
        last_study = resolved_options.get("study") or resolved_options["studies"][-1]
        options["cohort"] = sheets.read_cohort_files(
            spark, options["cohort"], last_study
        )
    if "dataset" in options:
        options["dataset"] = spark.read.parquet(options["dataset"])
    if "out_dir" not in options or "out_dir" in parameters:
        return job(spark, **options)
    path = f"{options.pop('out_dir')}/{job.__name__}"
    return publish(job(spark, **options), path)


def _restore(path: str) -> int:
    try:
        restore(build_session(), path)
    except FileNotFoundError as error:
        print(f"restore: {error}", file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show its first rows. The exit status is 1 if the input was rejected."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    if job_name == "restore":
        return _restore(options["path"])
    try:
        result = _run_job(build_session(), all_jobs()[job_name], options)
    except InputRejected as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    result.show()
    return int(
        job_name in _VALIDATED_JOBS and not result.dropna(subset="problem").isEmpty()
    )

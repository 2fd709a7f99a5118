"""Command-line interface: ``load`` and ``refresh`` run the main jobs, ``run`` runs any job and ``jobs`` lists them."""

import argparse
import ast
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from hoopmart import plans, streaming
from hoopmart.errors import HoopmartError
from hoopmart.model import DEFAULT_LEAGUE_ID, DEFAULT_SEASON, SOURCE_ORDER
from hoopmart.operators.fetch import FetchPolicy
from hoopmart.plans.fetching import (
    DEFAULT_POLICY,
    RUNS,
    fetch_runs,
    refresh_from_service,
    require_all_fetched,
)
from hoopmart.plans.loads import MISSING_CAREERS, RUN_SUMMARY, load_run
from hoopmart.plans.publishing import QUALITY_CHECKS
from hoopmart.runtime import session_builder
from hoopmart.sources.services import HttpService
from hoopmart.sources.store import Store
from hoopmart.sources.tables import TableFolder, literal_table

log = logging.getLogger("hoopmart")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if it failed on invalid or missing data."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _load and bool(options.roster_url) != bool(
        options.career_url
    ):
        parser.error("--roster-url and --career-url go together")
    logging.basicConfig(format="%(asctime)s %(name)s [%(levelname)s] %(message)s")
    log.setLevel(options.log_level)
    try:
        options.command(options)
    except (HoopmartError, AnalysisException) as error:
        log.error("%s", error, exc_info=options.log_level == "DEBUG")
        return 1
    return 0


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job packages whose required parameters are ``spark`` and ``data_dir``."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def _load(options: argparse.Namespace) -> None:
    spark = session_builder().getOrCreate()
    run_key = (options.season, options.league_id)
    landing = TableFolder(spark, options.landing)
    if options.roster_url:
        runs_df = literal_table(spark, RUNS, [run_key])
        require_all_fetched(
            fetch_runs(
                _build_service(options),
                runs_df,
                landing,
                options.max_players,
                _build_fetch_policy(options),
            )
        )

    published = load_run(
        landing, Store(spark, options.store), *run_key, options.max_players
    )
    print(f"Published {published.path}")
    published.read(RUN_SUMMARY).show(vertical=True)
    published.read(QUALITY_CHECKS).show(truncate=False)
    if (
        missing_careers := published.read(MISSING_CAREERS)
        .orderBy(*SOURCE_ORDER)
        .take(10)
    ):
        print(
            "The first players without career rows:",
            *(row.player_id for row in missing_careers),
        )


def _refresh(options: argparse.Namespace) -> None:
    spark = session_builder().getOrCreate()
    run_key = (options.season, options.league_id)
    job_kwargs = {
        "service": _build_service(options),
        "policy": _build_fetch_policy(options),
        "landing_dir": options.landing,
    }
    refresh_from_service(
        spark, options.landing, options.store, *run_key, **job_kwargs, strict=True
    ).show(vertical=True)


def _build_service(options: argparse.Namespace) -> HttpService:
    return HttpService(options.roster_url, options.career_url, dict(options.header))


def _build_fetch_policy(options: argparse.Namespace) -> FetchPolicy:
    return FetchPolicy(
        options.workers,
        options.timeout_seconds,
        options.attempts,
        options.backoff_seconds,
    )


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    if unknown := [name for name, _ in options.settings if name not in parameters]:
        raise SystemExit(
            f"{options.job} takes {', '.join(list(parameters)[2:]) or 'no settings'}, not {unknown[0]}"
        )
    job_kwargs = {
        name: (
            text
            if parameters[name].annotation in (str, str | None)
            else ast.literal_eval(text)
        )
        for name, text in options.settings
    }
    if "strict" in parameters:
        job_kwargs.setdefault("strict", True)
    spark = session_builder().getOrCreate()
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.save:
        result_df = Store(spark, options.save).replace(options.job, result_df)
    result_df.show(options.rows, truncate=60)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hoopmart", description="Basketball statistics from JSON to a star schema."
    )
    parser.add_argument(
        "--log-level",
        type=str.upper,
        choices=logging.getLevelNamesMapping(),
        default="INFO",
    )
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load",
        help="publish one season of one league, fetching it first if URLs are given",
    )
    load_parser.set_defaults(command=_load)
    _add_run_arguments(load_parser, needs_urls=False)
    load_parser.add_argument(
        "--max-players",
        type=int,
        metavar="N",
        help="for a trial: only the first N roster rows",
    )

    refresh_parser = subparsers.add_parser(
        "refresh", help="fetch one season of one league into a store that holds many"
    )
    refresh_parser.set_defaults(command=_refresh)
    _add_run_arguments(refresh_parser, needs_urls=True)

    run_parser = subparsers.add_parser(
        "run", help="run any job and show the first rows of its result"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of input tables, or a store")
    run_parser.add_argument(
        "settings",
        type=_pair,
        nargs="*",
        metavar="NAME=VALUE",
        help="the job's further arguments",
    )
    run_parser.add_argument(
        "--save", metavar="STORE", help="also publish the whole result there"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, metavar="N", help="how many rows to show"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _add_run_arguments(command: argparse.ArgumentParser, needs_urls: bool) -> None:
    command.add_argument(
        "landing", help="the folder of roster_payloads and career_payloads"
    )
    command.add_argument("store", help="the folder to publish to")
    command.add_argument("--season", default=DEFAULT_SEASON)
    command.add_argument("--league-id", default=DEFAULT_LEAGUE_ID)
    fetch_group = command.add_argument_group("fetching")
    fetch_group.add_argument("--roster-url", metavar="URL", required=needs_urls)
    fetch_group.add_argument("--career-url", metavar="URL", required=needs_urls)
    fetch_group.add_argument(
        "--header", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )
    for flag, default, help_text in (
        ("--workers", DEFAULT_POLICY.concurrency, "calls in flight at once"),
        (
            "--timeout-seconds",
            DEFAULT_POLICY.timeout_seconds,
            "how long a call may stay silent",
        ),
        (
            "--attempts",
            DEFAULT_POLICY.attempts,
            "calls per request, the first included",
        ),
        (
            "--backoff-seconds",
            DEFAULT_POLICY.backoff_seconds,
            "the first wait, which doubles with each attempt",
        ),
    ):
        fetch_group.add_argument(
            flag,
            type=type(default),
            default=default,
            metavar="N",
            help=f"{help_text} ({default})",
        )

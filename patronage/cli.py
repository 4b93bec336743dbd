"""Customer retention and lifetime-value analytics on Apache Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from patronage.errors import CheckFailed, log
from patronage.operators import audit
from patronage.plans import refresh_jobs, restatement
from patronage.plans.catalogue import JOBS
from patronage.plans.refresh import Refresh
from patronage.plans.stages import Inputs, build_all_stages
from patronage.session import build_session
from patronage.settings import Settings, load_settings
from patronage.sources import schemas
from patronage.sources.store import StageStore
from patronage.streaming import feed
from patronage.streaming import jobs as streams

_STREAMS = {
    job.__name__: job
    for job in (
        streams.classified_feed,
        streams.daily_revenue,
        streams.feed_quality,
        streams.customer_table,
        streams.cohort_retention,
        streams.segment_refresh,
        streams.clv_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a check fails and 2 if the input is invalid."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options, load_settings(options.settings, options.set))
    except (CheckFailed, ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1 if isinstance(error, CheckFailed) else 2
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("patronage", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--settings", metavar="FILE", help="a TOML file of settings"
        )
        subparser.add_argument(
            "--set", action="append", default=[], metavar="SECTION.NAME=VALUE"
        )
        return subparser

    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="JOB", help="see the command 'list'")
    run.add_argument("--data", required=True, metavar="FOLDER", help="the input tables")
    run.add_argument(
        "--output", metavar="FOLDER", help="where to store the job's tables"
    )
    run.add_argument(
        "--strict", action="store_true", help="fail instead of reporting findings"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    refresh = add_command("refresh", _refresh)
    for subparser in (refresh, add_command("restate", _restate)):
        subparser.add_argument(
            "--ledger", metavar="PATH", help="a typed Parquet ledger"
        )
        subparser.add_argument(
            "--extract", action="append", default=[], metavar="SHEET=PATH"
        )
        subparser.add_argument("--output", required=True, metavar="FOLDER")
    scope = refresh.add_mutually_exclusive_group()
    scope.add_argument(
        "--until", nargs="+", metavar="STAGE", help="stop after these stages"
    )
    scope.add_argument(
        "--only", metavar="STAGE", help="rebuild one stage from the stored ones"
    )

    for name, handler in (("audit", _audit), ("superseded", _superseded)):
        add_command(name, handler).add_argument(
            "--output", required=True, metavar="FOLDER"
        )

    follow = add_command("follow", _follow)
    follow.add_argument("job", choices=_STREAMS)
    follow.add_argument(
        "--inbox", required=True, metavar="FOLDER", help="where files arrive"
    )
    follow.add_argument("--output", required=True, metavar="FOLDER")
    follow.add_argument(
        "--ledger", metavar="PATH", help="the history, for jobs that build on it"
    )
    follow.add_argument("--files-per-batch", type=int, metavar="N")
    follow.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '10 minutes'"
    )
    return parser


def _list(options: argparse.Namespace, settings: Settings) -> None:
    """List the available jobs and their descriptions."""
    for name, job in JOBS.items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace, settings: Settings) -> None:
    """Run one job on a data directory."""
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    if options.strict and "strict" not in job_params:
        raise ValueError(f"{options.job} has no strict mode")
    kwargs = {
        "settings": settings,
        "output_dir": options.output,
        "strict": options.strict,
    }
    spark = build_session()
    result = job(
        spark, options.data, **{k: v for k, v in kwargs.items() if k in job_params}
    )
    if options.output and "output_dir" not in job_params:
        result = StageStore(spark, options.output).write(options.job, result)
    result.show(options.show, truncate=40)


def _inputs(options: argparse.Namespace) -> Inputs:
    if malformed := [extract for extract in options.extract if "=" not in extract]:
        raise ValueError(f"an extract is given as SHEET=PATH, not as {malformed[0]}")
    return Inputs(
        options.ledger, dict(extract.split("=", 1) for extract in options.extract)
    )


def _refresh(options: argparse.Namespace, settings: Settings) -> None:
    """Refresh the stage tables and dashboard document, or resume an incomplete refresh."""
    inputs = _inputs(options)
    store = StageStore(build_session(), options.output)
    if options.only:
        Refresh(store, build_all_stages(store, inputs, settings)).rerun(options.only)
    elif options.until:
        Refresh(store, build_all_stages(store, inputs, settings)).run(options.until)
    else:
        refresh_jobs.refresh_folder(store, inputs, settings).show(vertical=True)
        audit.enforce_checks(store.read("reconciliation"), "link")


def _restate(options: argparse.Namespace, settings: Settings) -> None:
    """Rebuild existing stage tables from a reissued ledger and record every changed row."""
    inputs = _inputs(options)
    store = StageStore(build_session(), options.output)
    restatement.restate(store, inputs, settings).orderBy("stage_no").show(
        truncate=False
    )


def _audit(options: argparse.Namespace, settings: Settings) -> None:
    """Audit the stage tables without rebuilding them; fail if they do not reconcile."""
    store = StageStore(build_session(), options.output)
    results = store.write_all(
        invariants=refresh_jobs.audit_invariants(store, settings),
        reconciliation=refresh_jobs.audit_chain(store, settings),
    )
    for checks_df in results.values():
        checks_df.show(truncate=False)
    audit.enforce_checks(results["reconciliation"], "link")


def _superseded(options: argparse.Namespace, settings: Settings) -> None:
    """Print the directories of superseded table versions, which a retention policy may remove."""
    for path in StageStore(build_session(), options.output).superseded():
        print(path)


def _follow(options: argparse.Namespace, settings: Settings) -> None:
    """Run a streaming job on new files in a directory, resuming from its checkpoint."""
    job = _STREAMS[options.job]
    needs_history = "history" in inspect.signature(job).parameters
    if needs_history != bool(options.ledger):
        raise ValueError(
            f"{options.job} {'needs' if needs_history else 'takes no'} --ledger"
        )
    spark = build_session()
    schema = (
        schemas.LEDGER_SCHEMA if job is streams.customer_table else schemas.FEED_SCHEMA
    )
    stream_df = feed.read_inbox(spark, options.inbox, schema, options.files_per_batch)
    history_args = [options.ledger] if needs_history else []
    writer = job(stream_df, StageStore(spark, options.output), *history_args, settings)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        feed.catch_up(writer)

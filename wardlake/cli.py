"""Run the hospital-quality warehouse from a shell or a timer.

Results are printed as one JSON object per line. The exit status is 1 if a run, a download or a request
failed, so that a scheduler can raise the alarm.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.json_values import to_json_compatible
from wardlake.functions.times import utc_now
from wardlake.jobs import Job, all_jobs
from wardlake.plans.loading.recovery import restore
from wardlake.plans.loading.repairs import close_abandoned_runs, replay_orphans
from wardlake.plans.loading.runs import RUN_REPORTS
from wardlake.plans.loading.setup import compact_tables, warehouse_setup
from wardlake.plans.reports import exports
from wardlake.plans.reports.dashboard import build_snapshot, write_snapshot
from wardlake.plans.reports.publishing import publish_views
from wardlake.plans.service.parameters import ROUTES, InvalidParameter
from wardlake.plans.service.responses import QueryService
from wardlake.schemas import HOSPITALS, STORED_TABLES, VISIT_METRICS
from wardlake.session import build_session
from wardlake.sources.download import HttpService, download_pull
from wardlake.sources.pages import audit_downloads
from wardlake.sources.tables import stream_pulls
from wardlake.sources.warehouse import Warehouse
from wardlake.streaming.loads import start_pull_load

# A command returns whether it succeeded.
Command = Callable[[SparkSession, argparse.Namespace], bool]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, job in sorted(all_jobs().items()):
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    try:
        return (
            0 if options.command(spark or build_session(options.master), options) else 1
        )
    except InvalidParameter as error:
        raise SystemExit(str(error)) from error


def _setup(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Create the stored tables that a warehouse lacks from those of a data folder, and publish the report views."""
    _print_rows(warehouse_setup(spark, options.data_dir, options.warehouse))
    _publish_views_if_ready(Warehouse(spark, options.warehouse))
    return True


def _fetch(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Download one pull of both datasets into the landing folder."""
    service = HttpService(
        {"hospitals": options.hospitals_url, "metrics": options.metrics_url}
    )
    pull_id = options.pull_id or int(f"{utc_now():%Y%m%d%H%M}")
    outcomes = audit_downloads(download_pull(spark, service, options.landing, pull_id))
    _print_rows(outcomes)
    return outcomes.filter("outcome = 'failed'").isEmpty()


def _load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load the pulls that have landed since the last load, and report their runs."""
    warehouse = Warehouse(spark, options.warehouse)
    earlier = warehouse.read(RUN_REPORTS)
    start_pull_load(stream_pulls(spark, options.landing), warehouse).awaitTermination()
    _publish_views_if_ready(warehouse)
    runs = warehouse.read(RUN_REPORTS).join(earlier, "log_id", "left_anti")
    _print_rows(runs.orderBy("log_id"))
    return runs.filter("status = 'FAILED'").isEmpty()


def _ask(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Answer one request to the query service."""
    tables = _open_existing_warehouse(spark, options.warehouse).latest()
    service = QueryService(
        tables.read(HOSPITALS, keys=True), tables.read(VISIT_METRICS, keys=True)
    )
    response = service.respond(options.route, dict(options.parameters))
    print(response)
    return response.status == 200


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a statement with positional values over a warehouse's tables and views."""
    _print_rows(
        _open_existing_warehouse(spark, options.warehouse).sql(
            options.statement, options.values
        )
    )
    return True


def _publish(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Write the dashboard's snapshot and its four CSV downloads to a new folder."""
    hospitals, metrics, runs = map(
        _open_existing_warehouse(spark, options.warehouse).latest().read, STORED_TABLES
    )
    write_snapshot(
        build_snapshot(hospitals, metrics, runs, utc_now()),
        f"{options.folder}/snapshot",
    )
    exports.write_hospitals(hospitals, f"{options.folder}/hospitals")
    exports.write_quality_metrics(
        metrics, hospitals, f"{options.folder}/quality_metrics"
    )
    exports.write_state_summary(hospitals, f"{options.folder}/states")
    exports.write_run_log(runs, f"{options.folder}/runs")
    return True


def _restore(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Copy the stored tables as they were at a moment (UTC) into another warehouse."""
    restore(
        _open_existing_warehouse(spark, options.warehouse),
        options.moment,
        Warehouse(spark, options.target),
    )
    return True


def _repair(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Merge quarantined metrics whose hospital has arrived, and close runs that never logged an end."""
    with _open_existing_warehouse(spark, options.warehouse).transaction() as tx:
        replay_orphans(tx)
        close_abandoned_runs(tx, utc_now())
    return True


def _compact(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rewrite a warehouse's tables into well-sized, sorted files."""
    with _open_existing_warehouse(spark, options.warehouse).transaction() as tx:
        compact_tables(tx)
    return True


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run one of the ready-made jobs on a data folder."""
    job = all_jobs()[options.job]
    arguments = {
        name: _parse_job_argument(job, name, text) for name, text in options.parameters
    }
    result = job(spark, options.data_dir, **arguments)
    if options.save:
        result.write.parquet(options.save)
    else:
        _print_rows(result)
    return True


def _publish_views_if_ready(warehouse: Warehouse) -> None:
    """Publish the report views as soon as the warehouse has the tables for them."""
    with warehouse.transaction() as tx:
        if all(map(tx.has, STORED_TABLES)):
            publish_views(tx)


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse under `root`. A mistyped path is an error rather than a warehouse without rows."""
    warehouse = Warehouse(spark, root)
    if warehouse.latest().version == 0:
        raise SystemExit(f"there is no warehouse under {root}")
    return warehouse


def _parse_job_argument(job: Job, name: str, text: str) -> object:
    """A value from the command line in the kind of the job's default: a time, a list, or else text."""
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None:
        raise SystemExit(f"{job.__name__} has no parameter {name!r}")
    if isinstance(parameter.default, datetime):
        return datetime.fromisoformat(text)
    return (
        [item for item in text.split(",") if item]
        if isinstance(parameter.default, tuple)
        else text
    )


def _print_rows(rows: DataFrame) -> None:
    as_json = to_json_compatible(rows).selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    )
    for (line,) in as_json.toLocalIterator():
        print(line)


def _name_and_value(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        added.set_defaults(command=command)
        for name in positionals:
            added.add_argument(name)
        return added

    add(_setup, "warehouse", "data_dir")
    fetch = add(_fetch, "landing")
    fetch.add_argument("--hospitals-url", required=True)
    fetch.add_argument("--metrics-url", required=True)
    fetch.add_argument(
        "--pull-id", type=int, help="by default the current minute, as YYYYMMDDHHMM"
    )
    add(_load, "warehouse", "landing")
    ask = add(_ask, "warehouse")
    ask.add_argument("route", choices=ROUTES)
    ask.add_argument(
        "parameters", nargs="*", type=_name_and_value, metavar="NAME=VALUE"
    )
    add(_sql, "warehouse", "statement").add_argument("values", nargs="*")
    add(_publish, "warehouse", "folder")
    add(_restore, "warehouse", "target").add_argument(
        "moment", type=datetime.fromisoformat
    )
    add(_repair, "warehouse")
    add(_compact, "warehouse")
    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )
    run = add(_run)
    run.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "parameters", nargs="*", type=_name_and_value, metavar="NAME=VALUE"
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of printing it",
    )
    return parser

"""Command-line interface for individual steps, both end-to-end pipelines and the snapshot jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stridelake.analytics import cohort
from stridelake.functions.file_names import LAKE_PREFIX
from stridelake.ingest import detection, direct, erasure, lake_load, restore, upload
from stridelake.ingest.landing import read_landed
from stridelake.jobs import all_jobs
from stridelake.models import adhoc, catalog
from stridelake.models.build import build_models, describe_models, read_stored_models
from stridelake.plans.direct import run_direct
from stridelake.plans.scheduled import run_scheduled
from stridelake.quality.suite import run_suite
from stridelake.session import build_session, create_dataframe
from stridelake.sources.folders import read_drop_folder
from stridelake.sources.lake import Lake
from stridelake.sources.snapshot import STATE_SETTING
from stridelake.sources.warehouse import Warehouse
from stridelake.streaming.operations import watch_folder

MAX_DISPLAY_ROWS = 200

OPTIONS = {
    "--drops": dict(
        required=True, help="the flat folder into which CSV files are dropped"
    ),
    "--lake": dict(required=True, help="the lake's root folder"),
    "--prefix": dict(
        default=LAKE_PREFIX, help="the lake's key prefix (default: %(default)s)"
    ),
    "--warehouse": dict(required=True, help="the warehouse's root folder"),
    "--names": dict(help="a new folder for a JSON line per candidate"),
    "--targets": dict(
        nargs="+",
        choices=detection.TARGETS,
        default=detection.TARGETS,
        help="what to detect for",
    ),
    "--database": dict(
        default="stridelake", help="a catalog database (default: %(default)s)"
    ),
    "user_ids": dict(nargs="+", type=int, help="the ids of the users"),
    "--mode": dict(
        choices=direct.MODES, default="replace", help="what to do with existing tables"
    ),
    "--use-manifest": dict(
        action="store_true", help="skip files whose checksum is recorded"
    ),
    "--no-manifest": dict(
        action="store_true", help="do not record the reload in the manifest"
    ),
    "--incremental": dict(
        action="store_true", help="open only the lake objects that changed"
    ),
    "--last-file-wins": dict(
        action="store_true", help="treat each file as a full snapshot"
    ),
    "--every": dict(help="keep running, with a batch this often, such as '1 minute'"),
    "--start": dict(
        type=date.fromisoformat, help="the first day, or the only one without --end"
    ),
    "--end": dict(type=date.fromisoformat, help="the last day"),
    "--min-baseline-days": dict(type=int, default=cohort.MIN_BASELINE_DAYS),
    "--data": dict(
        required=True, help="a folder with one Parquet file or directory per table"
    ),
    "--state": dict(
        help="a folder in which each job keeps its tables from one run to the next"
    ),
    "--output": dict(help="a new folder for the whole result as Parquet"),
    "--set": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="the value of :NAME",
    ),
    "query": dict(help="Spark SQL over the warehouse's tables and the staging views"),
    "table": dict(help="the name of a warehouse table"),
    "job": dict(help="the name of a job, as the command 'jobs' lists them"),
}


def command(*options: str):
    """Mark a `Commands` method as a subcommand that accepts the given options."""

    def decorator(method):
        method.options = options
        return method

    return decorator


class Commands:
    """Subcommand handlers. Each returns an exit code, or None on success."""

    def __init__(self, arguments: argparse.Namespace):
        self.arguments = arguments

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def files(self) -> DataFrame:
        return read_drop_folder(self.spark, self.arguments.drops)

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.arguments.lake, prefix=self.arguments.prefix)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.arguments.warehouse)

    @property
    def filters(self) -> cohort.Cohort:
        arguments = self.arguments
        return cohort.Cohort(
            arguments.start, arguments.end, arguments.min_baseline_days
        )

    @command("--drops", "--lake", "--prefix", "--warehouse", "--incremental")
    def run(self) -> int:
        """Detect, upload, load, build and check. Exits with 1 if a check fails."""
        result = run_scheduled(
            self.files, self.lake, self.warehouse, self.arguments.incremental
        )
        self._show(result.checks.report.orderBy("passed", "model", "column_name"))
        return result.exit_code

    @command("--drops", "--warehouse", "--use-manifest")
    def run_direct(self) -> int:
        """Load drop files directly, build the models and record the run in the run ledger."""
        result = run_direct(
            lambda: self.files, self.warehouse, self.arguments.use_manifest
        )
        return result.run.exit_code

    @command("--drops", "--lake", "--prefix", "--warehouse", "--names", "--targets")
    def detect(self) -> int:
        """Print pending uploads and reloads as JSON. Exits with 1 if a file is unusable."""
        targets = self.arguments.targets
        changes = detection.detect_changes(
            self.files, self.lake, self.warehouse, targets=targets
        )
        if detection.UPLOAD in targets:
            upload.record_repairs(changes, self.lake, self.warehouse)
        if self.arguments.names:
            detection.write_file_report(changes, self.arguments.names)
        summary = detection.summarize(changes).first()
        print(json.dumps(summary.asDict()))
        return summary.exit_code

    @command("--drops", "--lake", "--prefix", "--warehouse")
    def upload(self) -> None:
        """Upload new and changed drop files to the lake."""
        changes = detection.detect_changes(self.files, self.lake, self.warehouse)
        upload.upload(self.files, changes, self.lake, self.warehouse)
        self._show(upload.get_upload_actions(changes).groupBy("action").count())

    @command("--lake", "--prefix", "--warehouse", "--no-manifest", "--incremental")
    def load(self) -> None:
        """Reload the landing tables from the lake, replacing their contents."""
        signatures_df = lake_load.reload_landing(
            self.lake,
            self.warehouse,
            update_manifest=not self.arguments.no_manifest,
            incremental=self.arguments.incremental,
        )
        self._show(signatures_df)

    @command("--drops", "--warehouse", "--mode", "--use-manifest", "--last-file-wins")
    def ingest(self) -> None:
        """Load drop files directly into the landing tables."""
        report_df = direct.ingest(
            self.files,
            self.warehouse,
            mode=self.arguments.mode,
            use_manifest=self.arguments.use_manifest,
            last_file_wins=self.arguments.last_file_wins,
        )
        self._show(report_df.groupBy("action").count())

    @command("--drops", "--warehouse", "--every")
    def watch(self) -> None:
        """Append files to the landing tables as they arrive or change."""
        watch_folder(
            self.arguments.drops, self.warehouse, self.arguments.every
        ).awaitTermination()

    @command("--drops", "--lake", "--prefix", "--warehouse")
    def restore(self) -> int:
        """Restore missing and corrupt lake objects from drop files. Exits with 1 if any remain."""
        faults_df = restore.restore(
            self.files, self.lake, self.warehouse["upload_manifest"].read()
        )
        self._show(faults_df.groupBy("fault", "restored").count())
        return int(not faults_df.filter("NOT restored").isEmpty())

    @command("user_ids", "--lake", "--prefix", "--warehouse")
    def erase(self) -> int:
        """Erase users from the lake, landing and marts. Exits with 1 if an object has no ids."""
        user_rows = [(user_id,) for user_id in self.arguments.user_ids]
        users_df = create_dataframe(self.spark, user_rows, "user_id bigint")
        report_df = erasure.erase_users(users_df, self.lake, self.warehouse)
        self._show(report_df.groupBy("state").count())
        return int(not report_df.filter("state = 'unchecked'").isEmpty())

    @command("--warehouse")
    def build(self) -> None:
        """Build the staging views and marts from the landing tables."""
        self._show(describe_models(build_models(self.warehouse)))

    @command("--warehouse", "--database")
    def publish(self) -> None:
        """Register the landing tables and marts in the Spark catalog."""
        catalog.publish(self.warehouse, self.arguments.database)

    @command("--warehouse")
    def check(self) -> int:
        """Run all data quality checks on the latest build. Exits with 1 if any check fails."""
        models = read_stored_models(self.warehouse, allow_missing=True)
        result = run_suite(models, self.warehouse["check_report"])
        self._show(result.report.orderBy("passed", "model", "column_name"))
        return result.exit_code

    @command("--warehouse", "--start", "--end", "--min-baseline-days", "--output")
    def trend(self) -> None:
        """Compute the daily cohort trend from the deviation mart."""
        deviation_df = self.warehouse["user_activity_deviation"].read()
        self._deliver(cohort.daily_trend(deviation_df, self.filters))

    @command("--warehouse", "--start", "--end", "--min-baseline-days")
    def kpi(self) -> None:
        """Show the deviation mart's date range and the KPIs for the latest day."""
        deviation_df = self.warehouse["user_activity_deviation"].read()
        self._show(cohort.date_bounds(deviation_df))
        self._show(cohort.latest_kpi(deviation_df, self.filters))

    @command("query", "--warehouse", "--set", "--output")
    def sql(self) -> None:
        """Run SQL on the warehouse."""
        parameters = dict(self.arguments.set)
        self._deliver(adhoc.query(self.warehouse, self.arguments.query, **parameters))

    @command("table", "--warehouse", "--output")
    def show(self) -> None:
        """Show the current rows of a warehouse table, or a table named after its source files."""
        table_name = self.arguments.table
        table = self.warehouse[table_name]
        self._deliver(
            table.read() if table.exists() else read_landed(self.warehouse, table_name)
        )

    @command("table", "--warehouse")
    def compact(self) -> None:
        """Compact a table's appends and upserts into one write, and list its unused folders."""
        table = self.warehouse[self.arguments.table]
        table.compact()
        print(*table.unused_folders(), sep="\n")

    @command("--warehouse")
    def unused(self) -> None:
        """List folders no longer used by any table, for a retention policy to remove."""
        for folder in self.warehouse.unused_folders():
            print(folder)

    @command()
    def jobs(self) -> None:
        """List the jobs that run on a snapshot folder."""
        for name, job in all_jobs().items():
            print(f"{name:30} {inspect.getdoc(job)}")

    @command("job", "--data", "--state", "--output")
    def job(self) -> None:
        """Run one job on a snapshot folder."""
        job = all_jobs().get(self.arguments.job)
        if job is None:
            raise SystemExit(f"There is no job named {self.arguments.job}")
        if self.arguments.state:
            self.spark.conf.set(
                STATE_SETTING, f"{self.arguments.state}/{self.arguments.job}"
            )
        self._deliver(job(self.spark, self.arguments.data))

    def _deliver(self, df: DataFrame) -> None:
        if self.arguments.output:
            df.write.parquet(self.arguments.output)
        else:
            self._show(df)

    def _show(self, df: DataFrame) -> None:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stridelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            subparser.set_defaults(method=method)
            for option in method.options:
                subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stridelake").setLevel(logging.INFO)
    return arguments.method(Commands(arguments)) or 0

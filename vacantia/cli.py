"""Run the jobs from a shell or a scheduler.

A warehouse is a folder in which the jobs keep their tables under fixed names: geography, raw,
staging, curated, snapshot, dashboard, skill_index, quarantine and so on.
"""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacantia.functions.dates import in_date_range
from vacantia.operators.selection import Selection
from vacantia.plans import daily_run, dashboard, extract, load, maintain, transform
from vacantia.queries import catalog, inputs
from vacantia.runtime.scratch import releasing_scratch
from vacantia.runtime.session import build_session
from vacantia.schemas import CURATED, STAGING
from vacantia.skills.index import SkillIndex
from vacantia.sources import batches, snapshots
from vacantia.sources.curated import read_curated
from vacantia.sources.geography import read_geography_table
from vacantia.sources.partitioned import stream_partitioned
from vacantia.sources.staging import read_staging, read_staging_day
from vacantia.sources.tables import read_table, read_table_stream
from vacantia.streaming import alerts, ingest, metrics

# Each table of running figures, with its job and the warehouse table that it follows.
_STREAMING_METRICS = {
    "class_trend": (metrics.stream_class_trend, "staging", STAGING),
    "company_activity": (metrics.stream_company_activity, "staging", STAGING),
    "vacancy_state": (metrics.stream_vacancy_state, "staging", STAGING),
    "province_kpis": (metrics.stream_province_kpis, "curated", CURATED),
}


class Commands:
    """One method per command. The first line of its docstring is the command's help."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.spark = spark
        self.options = options

    def provinces(self) -> None:
        """Replace the geography table with a CSV file of name, lat and long."""
        load.load_province_file(self.spark, self.options.file, self._path("geography"))

    def run(self) -> None:
        """Extract saved pages, stage and curate them, and export the snapshot."""
        folders = daily_run.RunFolders.under(self.options.warehouse)
        folders = replace(folders, staging=self._staging_path())
        daily_run.run_batch(*self._crawl(), self._geography(), folders, *self._days())

    def extract(self) -> None:
        """Replace the raw CSV batches of some load days with what their saved pages hold."""
        outputs = self._path("raw"), self._path("skipped_links")
        extract.scrape_to_raw_batches(*self._crawl(), *outputs, *self._days())

    def load(self) -> None:
        """Append raw CSV batches to staging."""
        files = batches.read_batch_files(self.spark, self._path("raw"))
        due = files.filter(in_date_range("load_date", *self._days()))
        load.load_batches_to_staging(
            due, self._staging_path(), self._path("quarantine/load")
        )

    def curate(self) -> None:
        """Add the new postings of one load day to the curated table."""
        added = transform.curate_load_day(
            read_staging_day(self.spark, self._staging_path(), self.options.day),
            self._geography(),
            self._path("curated"),
            self.options.day,
            replace_dates=self.options.replace_dates,
            null_safe=True,
        )
        print(f"Added {added.count()} postings.")

    def backfill(self) -> None:
        """Add the new postings of a range of load days to the curated table."""
        transform.backfill_curated(*self._transform_inputs(), *self._days())

    def upsert(self) -> None:
        """Merge staging into the curated table, letting newer postings replace older ones."""
        changes = transform.upsert_latest_postings(*self._transform_inputs())
        changes.groupBy("outcome").count().show()

    def ingest(self) -> None:
        """Curate the raw CSV batches that have arrived since the last time."""
        ingest.ingest_incrementally(
            batches.stream_batch_files(self.spark, self._path("raw")),
            self._geography(),
            self._path("curated"),
            self._path("quarantine/ingest"),
            self._path("checkpoints/ingest"),
        )

    def stage(self) -> None:
        """Stage the vacancy pages that have arrived since the last time."""
        ingest.stream_pages_to_staging(
            read_table_stream(self.spark, self.options.data, "detail_pages"),
            inputs.runs(self.spark, self.options.data),
            self._staging_path(),
            self._path("quarantine/stage"),
            self._path("checkpoints/stage"),
        )

    def follow(self) -> None:
        """Update a table of running figures with the rows appended since the last time."""
        name = self.options.figures
        job, source, schema = _STREAMING_METRICS[name]
        path = self._staging_path() if source == "staging" else self._path(source)
        appended = stream_partitioned(self.spark, path, schema)
        job(appended, self._path(name), self._path(f"checkpoints/{name}")).show()

    def alert(self) -> None:
        """Raise alerts for the saved searches that newly staged sightings match."""
        alerts.stream_skill_alerts(
            stream_partitioned(self.spark, self._staging_path(), STAGING),
            read_table(self.spark, self.options.data, "skill_searches"),
            self._path("alerts"),
            self._path("checkpoints/alerts"),
        )

    def relocate(self) -> None:
        """Give the curated postings the geography table's current coordinates."""
        maintain.refresh_coordinates(self._geography(), self._path("curated"))

    def compact(self) -> None:
        """Write staging without its copies to a new table, which --staging can then name."""
        maintain.compact_staging(self._staged(), self._path(self.options.into))

    def restore(self) -> None:
        """Add the vacancies of an archived CSV snapshot that the curated table lacks."""
        files = snapshots.read_snapshot_files(self.spark, self.options.snapshot)
        load.import_snapshot(
            files, self._path("curated"), self._path("quarantine/restore")
        )

    def audit(self) -> None:
        """Save the curated postings that break a rule, and show how many break each."""
        _, totals = maintain.audit_curated(
            self._curated(), self._geography(), self._path("audit")
        )
        totals.show()

    def export(self) -> None:
        """Replace the CSV snapshot of the curated table."""
        snapshots.export_snapshot(self._curated(), self._path("snapshot"))

    def dashboard(self) -> None:
        """Replace the dashboard's tables, and show the headline figures."""
        chosen = self.options
        selection = Selection(chosen.provinces, chosen.classes, chosen.low, chosen.high)
        if chosen.snapshot:
            files = snapshots.read_snapshot_files(self.spark, chosen.snapshot)
            quarantine_path = self._path("quarantine/snapshot")
            postings = load.load_snapshot(
                files, quarantine_path, dashboard.UNUSED_COLUMNS
            )
        else:
            postings = self._curated()
        refreshed = dashboard.refresh_dashboard(
            postings, self._path("dashboard"), selection
        )
        refreshed.panels["kpi_summary"].show(vertical=True)

    def index(self) -> None:
        """Replace the recommender's index of the curated table."""
        SkillIndex.build(self._curated()).save(self._path("skill_index"))

    def recommend(self) -> None:
        """Show the indexed postings that are closest to some skills."""
        index = SkillIndex.load(self.spark, self._path("skill_index"))
        best = index.recommend(self.options.skills, self.options.rows)
        best.orderBy("rank").show(self.options.rows, truncate=False)

    def query(self) -> None:
        """Run a ready-made query over a data folder."""
        result = catalog.all_queries()[self.options.name](self.spark, self.options.data)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.rows, truncate=60)

    def _path(self, table: str) -> str:
        return f"{self.options.warehouse}/{table}"

    def _staging_path(self) -> str:
        return self._path(self.options.staging)

    def _days(self) -> tuple[date | None, date | None]:
        return self.options.first_day, self.options.last_day

    def _crawl(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return inputs.crawl_tables(self.spark, self.options.data)

    def _geography(self) -> DataFrame:
        return read_geography_table(self.spark, self._path("geography"))

    def _staged(self) -> DataFrame:
        return read_staging(self.spark, self._staging_path())

    def _curated(self) -> DataFrame:
        return read_curated(self.spark, self._path("curated"))

    def _transform_inputs(self) -> tuple[DataFrame, DataFrame, str]:
        return self._staged(), self._geography(), self._path("curated")


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(prog="vacantia", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        method: Callable[[Commands], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name, summary = method.__name__, method.__doc__
        one = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        one.set_defaults(command=method)
        return one

    warehouse, data, days = (ArgumentParser(add_help=False) for _ in range(3))
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the jobs' tables"
    )
    warehouse.add_argument(
        "--staging", default="staging", help="the name of its staging table"
    )
    data.add_argument(
        "--data", required=True, help="the folder of the <name>.parquet inputs"
    )
    days.add_argument(
        "--first-day", type=date.fromisoformat, help="the first load day to take"
    )
    days.add_argument(
        "--last-day", type=date.fromisoformat, help="the last load day to take"
    )

    add(Commands.provinces, warehouse).add_argument("file")
    add(Commands.run, warehouse, data, days)
    add(Commands.extract, warehouse, data, days)
    add(Commands.load, warehouse, days)

    curate = add(Commands.curate, warehouse)
    curate.add_argument(
        "--day", type=date.fromisoformat, help="by default the latest load day"
    )
    curate.add_argument(
        "--replace-dates",
        action="store_true",
        help="drop the stored postings of every date that receives new ones",
    )

    add(Commands.backfill, warehouse, days)
    add(Commands.upsert, warehouse)
    add(Commands.ingest, warehouse)
    add(Commands.stage, warehouse, data)
    add(Commands.follow, warehouse).add_argument("figures", choices=_STREAMING_METRICS)
    add(Commands.alert, warehouse, data)
    add(Commands.relocate, warehouse)
    add(Commands.compact, warehouse).add_argument("--into", default="compacted_staging")
    add(Commands.restore, warehouse).add_argument(
        "snapshot", help="a folder of CSV files"
    )
    add(Commands.audit, warehouse)
    add(Commands.export, warehouse)

    panels = add(Commands.dashboard, warehouse)
    panels.add_argument(
        "--snapshot", help="CSV files to read in place of the curated table"
    )
    panels.add_argument("--provinces", nargs="*", help="by default all")
    panels.add_argument("--classes", nargs="*", help="by default all")
    panels.add_argument("--low", type=int, help="the lowest salary midpoint, in rupiah")
    panels.add_argument(
        "--high", type=int, help="the highest salary midpoint, in rupiah"
    )

    add(Commands.index, warehouse)
    recommend = add(Commands.recommend, warehouse)
    recommend.add_argument("skills", help="such as 'Python, SQL'")
    recommend.add_argument(
        "--rows", type=int, default=5, help="how many postings to show"
    )

    query = add(Commands.query, data)
    queries = catalog.all_queries()
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {one.__doc__}" for name, one in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.add_argument("--output", help="a new folder for the whole result as Parquet")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in the given session or in a new one."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vacantia").setLevel(logging.INFO)
    session = spark or build_session(f"vacantia-{options.command.__name__}")
    try:
        with releasing_scratch():
            options.command(Commands(session, options))
    except (FileExistsError, ValueError) as refusal:
        parser.exit(1, f"{parser.prog}: {refusal}\n")
